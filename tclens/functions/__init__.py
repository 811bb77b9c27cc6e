"""Column expressions that stay inside Spark's generated code: finite tests, bins, scaling, SQL text."""
