"""Column expressions for codes, web pages and geometries, using only Spark built-in functions."""
