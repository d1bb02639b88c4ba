"""Whole jobs over a folder of Parquet tables (``<folder>/<table>.parquet``).

Each public function takes ``(spark, tables_dir, **parameters)`` and returns
the job's result as a DataFrame; jobs with side effects (stored KPIs, ledgers,
quarantines) write under the session's shared checkpoint folder.
"""
