"""Match analytics and outcome prediction on Apache Spark.

The package loads international football results and live fixture feeds,
stages them into one labelled match table, derives each team's pre-match
form, rest and strength with DataFrame windows, trains a three-class
outcome model with MLlib and serves monitoring summaries as DataFrames.

Layout:

* ``functions``  column expressions (dates, outcomes, JSON record fields)
* ``operators``  reusable DataFrame operators (skew-safe numbering,
  chunked trailing windows, latest row per key)
* ``sources``    readers, raw table definitions and snapshot publishing
* ``plans``      the domain transformations: staging, features, ratings,
  exploration, ingest and the model
* ``streaming``  the incremental live-fixture stream
* ``jobs``       runnable jobs over a folder of input tables
"""

__version__ = "0.1.0"
