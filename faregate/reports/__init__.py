"""Ridership reports, standalone or joined with station, weather and crime data."""
