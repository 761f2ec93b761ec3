"""Column expressions and per-file helpers used by the operators."""
