"""Data sources and sinks: the landing zone, stored tables, exports and shared scratch space."""
