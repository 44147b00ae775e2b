"""Statistical models fitted to ridership."""
