"""Spark ML models for churn, voice quality and handovers."""
