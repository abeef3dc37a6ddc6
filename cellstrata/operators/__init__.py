"""DataFrame operators not built into Spark, designed to tolerate data skew and executor loss."""
