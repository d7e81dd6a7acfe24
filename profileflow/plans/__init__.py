"""Jobs and queries as functions of (spark, tables folder), with DuckDB statements beside them."""
