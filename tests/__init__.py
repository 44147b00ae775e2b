"""Tests for the faregate library."""
