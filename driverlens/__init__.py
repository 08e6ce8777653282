"""driverlens: align climate-driver series into a panel, derive features, fit
regressions and rank which drivers explain a temperature-anomaly target.

Every step is a Spark DataFrame job.  Sub-packages:

- ``sources``   parse landed text lines and wide indicator tables into typed rows
- ``functions`` column-level helpers (tokenising, calendar, labels)
- ``operators`` reusable DataFrame -> DataFrame building blocks (fills, windows,
  newest-landing selection, guarded statistics, exact quantiles)
- ``plans``     the end-to-end jobs: panel, features, models, importance, diagnostics
- ``streaming`` incremental ingestion and upserts with Structured Streaming
- ``tasks``     one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
