"""Data quality checks on raw deliveries, cleaned text and the live feed."""
