"""Runnable jobs: each function takes a Spark session and the folder holding the survey
tables (``responses.parquet``, ``workbooks.parquet``, the gazetteers, ...) and returns
the lazy result DataFrame of one report or check."""
