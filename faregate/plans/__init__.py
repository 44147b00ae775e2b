"""Batch jobs that write output: cleaned folders, exports and incrementally maintained tables."""
