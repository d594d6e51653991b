"""Column expressions for raw values, names, dates and weeks. All run in the JVM and none raises on malformed data."""
