"""A bronze, silver and gold warehouse for mobile network data, built from Spark jobs."""

__version__ = "0.1.0"
