"""Composed keyword jobs and the named queries built from them.

``keyword_job`` holds the reusable compositions; the other modules hold one
function per named query, each taking ``(spark, data_dir)`` where
``data_dir`` is a folder of Parquet tables named ``<table>.parquet``.
"""
