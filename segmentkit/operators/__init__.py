"""Table-in, table-out operators built from Spark's native DataFrame expressions."""
