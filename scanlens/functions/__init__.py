"""Column-level building blocks, all built from native Spark expressions."""
