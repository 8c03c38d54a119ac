"""Jobs of the lake: each builds one table as a Spark plan.

Functions named after a table take DataFrames; the ``(spark, source_dir)``
forms read the lake's raw tables from ``source_dir`` and run the same plan.
"""
