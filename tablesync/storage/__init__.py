"""Storage for job output: intermediate files and Parquet tables with atomic commits."""
