"""Column expressions and small pure helpers shared by sources, operators and jobs."""
