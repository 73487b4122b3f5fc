"""tidemark: incremental warehouse loads on Spark.

The library derives a high-water mark with a lookback window, extracts the
feed rows loaded after it, enriches them from a region dimension, merges
them into history by upsert or append, and publishes dated, partitioned
zlib ORC snapshots.  It also runs parameterised employee exports, decodes
submitted job requests, audits the raw tables, passes SQL through to Spark
and runs the same load as a restartable Structured Streaming job.

Everything is expressed with the DataFrame / Spark SQL / Structured
Streaming APIs so that Catalyst prunes columns, pushes filters into the
scans and plans the shuffles.
"""

__version__ = "0.1.0"
