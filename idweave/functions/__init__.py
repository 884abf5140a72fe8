"""Column expressions shared by the jobs: identifiers, keys and probabilities."""
