"""Jobs and queries: each query is a function of (spark, folder of input tables)."""
