"""General-purpose ``DataFrame`` operators that are resistant to data skew."""
