"""Row-level business rules implemented as column expressions using Spark built-in functions."""
