"""Column expressions shared by the operators (tokens, numbers, arrays, names)."""
