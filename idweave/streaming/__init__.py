"""Structured Streaming versions of the ingest, propagation and sink jobs.

Every stream writes through ``foreachBatch`` into folders partitioned by
the micro-batch id, overwriting that partition, so a micro-batch replayed
after a failure replaces its own output instead of duplicating it.  The
checkpoint records which source files each micro-batch read, so a restart
continues where the last committed micro-batch ended.  No stream uses a
watermark: late rows are always accepted.
"""
