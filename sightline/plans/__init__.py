"""End-to-end jobs: read the tables, build one lazy plan from the operators, write the result.

Modules ending in ``_jobs`` expose one function per job with the signature
``(spark, tables_dir) -> DataFrame``, reading ``<tables_dir>/<table>.parquet``.
"""
