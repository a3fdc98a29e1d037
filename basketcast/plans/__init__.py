"""Batch jobs over a folder of tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write files take an
`output` folder, which defaults to a new folder under `spark.checkpoint.dir`.

Each `*_sql` module holds the DuckDB reference queries used to test the corresponding job module.
"""
