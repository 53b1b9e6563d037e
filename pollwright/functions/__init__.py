"""Column expressions for JSON, metric specs, endpoint fields and time."""
