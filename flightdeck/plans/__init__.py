"""End-to-end batch jobs, each a function of (spark, folder of tables)."""
