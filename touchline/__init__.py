"""touchline: football match data pipelines on Spark.

The package turns raw football data (event files, match files and the file
tree they are synced from) into analysis-ready tables, and builds match,
team and player analytics on top of them. Everything is expressed with the
DataFrame API so that Catalyst plans the work and it scales out with the
cluster.

Layout:

- ``functions``: column expressions (lenient casts, match clock, kick-off
  timestamps, raw-zone paths, Git blob hashes).
- ``sources``: readers and writers (whole-file JSON, Parquet sinks, file
  listings, sync manifests, the given tables).
- ``operators``: reusable DataFrame-to-DataFrame steps (flattening specs,
  the raw-zone view of deliveries, size-checked joins, graph and model
  helpers).
- ``plans``: end-to-end jobs and reports, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming jobs over event deliveries.
"""

__version__ = "0.1.0"
