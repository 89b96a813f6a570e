"""Column expressions and small per-batch helpers shared by the jobs."""
