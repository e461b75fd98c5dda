"""Column expressions and reusable plan fragments."""
