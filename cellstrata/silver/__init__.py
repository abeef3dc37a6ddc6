"""Silver layer: typed, deduplicated tables built from raw data, with a quarantine and a quality circuit breaker."""
