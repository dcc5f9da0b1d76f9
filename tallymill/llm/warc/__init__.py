"""Read and write WARC 1.1 web archives with one gzip member per record.

Tasks open archives through `pyarrow.fs`, so they can be stored on a shared filesystem, HDFS or an object store.
"""
