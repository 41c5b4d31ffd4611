"""Column expressions: tokenizing, strict number parsing, time conversion, JSON fields."""
