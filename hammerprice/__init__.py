"""hammerprice: Spark jobs for a used-vehicle auction price service.

The package turns landed auction pages into listing rows, ingests them
incrementally, enriches them with valuations and a gap-filled daily stock
index, trains gradient-boosted price models with MLlib and explains each
price in dollars per feature.

Layout:

* ``sources``   -- table readers, typed views and append sinks.
* ``functions`` -- column-expression helpers (regex capture, dates, JSON).
* ``operators`` -- DataFrame -> DataFrame transformations, one per step.
* ``plans``     -- composite batch jobs built from operators.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
* ``jobs``      -- one ``(spark, folder)`` entry point per job, reading tables
  from a folder of Parquet files.
"""

__all__ = ["session"]
