"""Data pipelines, with one package per domain.

Alongside its transformation modules, which take and return DataFrames, each package contains:

- `jobs`: command-line entry points that read raw files and write results;
- `queries`: the same logic over a directory of Parquet tables, as functions of `(spark, data_dir)`;
- `sql`: DuckDB reference queries that give the exact results the tests compare against.
"""
