"""fairtally: fair k-center clustering and stream summaries on Spark DataFrames.

Two workloads share this package:

* labelled points clustered under per-group quotas (fair farthest-first
  traversal, the two-round coreset method, covering radius and its profiles);
* integer streams summarized exactly and approximately (histograms, distinct
  items, Sticky Sampling, Count-Min), as batch jobs over stored lines and as
  Structured Streaming jobs.

Sub-packages:

``functions``  column expressions (parsing, seeded hashing, distances)
``sources``    typed, validated inputs built from the raw tables
``operators``  DataFrame-in, DataFrame-out building blocks
``plans``      the named jobs, each a function of (spark, table folder)
``streaming``  Structured Streaming forms of the stateful stream jobs
"""

__version__ = "0.1.0"
