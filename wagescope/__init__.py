"""wagescope: salary and compensation analytics on Spark.

The package turns raw job-market tables (adverts, employers, industry and
skill links, lookup maps, offers and estimate requests) into curated tables,
answers filtered questions about pay, benchmarks employer offers against the
posting market and trains MLlib forests that predict salary and pay type.

Layout:

- ``sources``    reading raw tables with declared schemas, writing and
                 reading curated tables, JSON export.
- ``functions``  Column-level rules (salary range, pay type, dates, levels).
- ``operators``  DataFrame -> DataFrame building blocks: curation, filters,
                 salary statistics, skills, benchmarking, prediction
                 analytics, features and models, data-quality reports.
- ``plans``      Runnable jobs over a folder of raw tables: each reads the
                 tables it needs and returns (or writes) one result.
- ``streaming``  Structured Streaming and incremental versions of curation,
                 trends and offer benchmarking.
"""

__version__ = "0.3.0"
