"""Queries over the HR, project and order tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet file per table, and returns a lazy DataFrame.
"""
