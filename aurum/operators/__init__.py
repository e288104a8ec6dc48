"""DataFrame-to-DataFrame operators: survivorship, keyed merges, quality checks and reports."""
