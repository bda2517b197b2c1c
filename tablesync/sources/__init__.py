"""Input sources: a directory of Parquet tables, a directory of config files, or a database."""
