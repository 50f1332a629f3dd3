"""Column expressions. Everything here is evaluated by Spark's built-in functions."""
