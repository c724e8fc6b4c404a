"""Outputs: Parquet tables (overwrite, evolving append, partitioned landing,
clustered layouts) and JDBC databases."""
