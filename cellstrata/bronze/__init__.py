"""Bronze layer: raw data ingestion and preparation."""
