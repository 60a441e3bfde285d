"""Column expressions that use only Spark built-in functions and support both batch and streaming DataFrames."""
