"""Readers and writers for data outside the warehouse: tables, CSV folders and the Kafka topic."""
