"""Jobs and reports, grouped by data domain.

Each module defines functions over DataFrames and paths, followed by query entry points of the form
`query(spark, data_dir)` that apply them to a directory of the tables in `sources.tables`. Queries
that write output use a new directory under `spark.checkpoint.dir`.
"""
