"""Data sources for bars, results and requests: Parquet directories, databases and file streams."""
