"""Column expressions, and array helpers for the few UDFs with no built-in Spark equivalent."""
