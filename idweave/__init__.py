"""idweave: a probabilistic identity graph built on Spark DataFrames.

Observations that two identifiers belong to the same person (live sync
messages and partner crosswalk files) become weighted edges; edges are
combined by multiplying probabilities along shared neighbours, kept as an
adjacency changelog, and applied to a serving table.  Every job takes and
returns DataFrames and runs as ordinary Spark SQL plans.
"""

__version__ = "0.1.0"
