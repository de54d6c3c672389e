"""Analyst reports and dashboard datasets built from the registered tables."""
