"""Named jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding one Parquet dataset per table
(``claims.parquet``, ``claim_lines.parquet``, ...). Parameters have the
production defaults and can be passed as keywords. Some modules also hold
reference SQL (DuckDB dialect over the same tables, registered as views
under their names) that states what a job returns; tests compare the two.
"""
