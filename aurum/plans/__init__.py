"""Queries and jobs over a folder of tables, each taking (spark, root)."""
