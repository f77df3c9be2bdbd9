"""Column expressions composed of built-in Spark functions, with no per-row Python execution."""
