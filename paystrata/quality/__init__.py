"""Data quality tools for the layers: reconciliation, profiling, quarantine maintenance and change history."""
