"""End-to-end jobs over the site and area tables.

Every public function takes ``(spark, tables_dir)``, reads the Parquet
tables it needs from that folder and returns a lazy DataFrame (jobs that
save evidence also write it). Constants ending in ``_SQL`` state the same
result in plain SQL over views named like the tables; the tests run them on
DuckDB and compare.
"""
