"""Readers for the raw inputs: sync messages, crosswalk lines, changelogs and binary archives."""
