"""End-to-end jobs over stored tables; each takes (spark, root) and returns a DataFrame."""
