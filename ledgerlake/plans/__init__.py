"""Whole jobs over a directory of landed tables.

Each public function takes ``(spark, data_dir)`` and returns the job's result
as a DataFrame; the directory holds ``market_records``, ``ticker_records``,
``global_payloads`` and ``feed_pages`` as Parquet.
"""
