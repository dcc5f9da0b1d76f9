"""I/O for raw text directories, Parquet tables, keyed tables, result files and scratch space."""
