"""Column expressions for cleaning and comparing values."""
