"""refinery: batch and streaming Spark jobs that turn raw game-sales deliveries
and taxi trip records into clean, checked summary tables.

Subpackages:

* ``functions`` -- column expressions shared by every job (lenient parsing of
  delivered text, exact cent sums, checked broadcasts).
* ``sources``   -- readers and writers: CSV folders, zip and gzip deliveries,
  raw landing, Parquet datasets and catalog tables.
* ``operators`` -- lazy ``DataFrame -> DataFrame`` transformations: cleaning,
  staging models, summaries, data-quality checks, analytics, sketches, graph
  and model fitting over trips.
* ``plans``     -- the runnable jobs that chain operators and sinks (the sales
  transform job, model build, full refresh, trip cleaning job and refresh).
* ``streaming`` -- Structured Streaming versions of the trip summaries and the
  sales file ingest.

Nothing in the library creates, reconfigures or stops a SparkSession; callers
pass their own.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
