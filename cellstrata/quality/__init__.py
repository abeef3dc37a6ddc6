"""Data quality reports for each layer, and the published data contracts of the marts."""
