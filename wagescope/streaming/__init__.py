"""Incremental and streaming jobs.

- ``curation``   adverts curated as they arrive, appended through Spark's
                 exactly-once file sink.
- ``trends``     monthly salary trends kept exact while adverts arrive.
- ``offers``     submitted offers benchmarked against a market snapshot.
- ``upsert``     arriving adverts merged into a postings table keyed by job.

Every job keeps its progress in a checkpoint folder, so stopping and
restarting it neither loses nor repeats rows.
"""
