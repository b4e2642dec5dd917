"""Column expressions for reading raw cells and text."""
