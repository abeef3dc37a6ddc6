"""Table definitions and warehouse storage."""
