"""tessera: analytics jobs on Spark DataFrames.

Text statistics, clustering, classification, flight-network analytics and
caption-sequence modelling, written as Spark SQL / DataFrame plans over raw
text-line tables.  Sub-packages:

* ``sources``   - parsers that turn raw delivered lines into typed tables, with
  quarantine of refused lines, and durable table sinks.
* ``functions`` - reusable column expressions (tokenising, label maps, formats).
* ``operators`` - DataFrame-to-DataFrame building blocks (aggregations, graph
  loops, metrics, model fits).
* ``plans``     - whole jobs and named queries taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and counting jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
