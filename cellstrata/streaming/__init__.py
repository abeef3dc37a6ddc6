"""The streaming event pipeline, from the Kafka topic to hourly tables, and its monitoring."""
