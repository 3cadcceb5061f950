"""Column expressions, decision rules and small executor-side numeric helpers."""
