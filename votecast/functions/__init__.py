"""Column expressions and domain constants."""
