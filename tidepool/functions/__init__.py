"""Column-level helpers built from Spark SQL built-ins (no Python UDFs)."""
