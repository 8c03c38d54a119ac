"""lakeingest: a PySpark engine for a layered bank-complaints data lake.

It lands delimited files and message streams, repairs their text, conforms
them to declared schemas, de-duplicates by priority, links records by tax id,
exact name or fuzzy name, and stores raw, trusted and delivery Parquet layers
behind data-quality gates, with dataset metadata and Structured Streaming
enrichment.  Every job is a Spark plan built with the DataFrame API.

Where to start:

- ``lakeingest.jobs.JOBS``: every job by name, as a function of
  ``(spark, source_dir)``; ``python -m lakeingest JOB SOURCE_DIR`` runs one.
- ``lakeingest.plans.etl.run_layers`` / ``run_layers_from_files`` /
  ``run_layers_from_storage``: the whole raw -> trusted -> delivery batch.
- ``lakeingest.plans.quality.publish_trusted_registry``: the gated, versioned publish.
- ``lakeingest.streaming.jobs``: the streaming jobs (``start_*`` / ``read_*``).
- ``lakeingest.sources.landing.read_landed_files``: landed files in storage as numbered lines.
"""

__version__ = "0.1.0"
