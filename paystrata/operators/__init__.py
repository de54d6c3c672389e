"""Reusable DataFrame transformations for building the pipeline layers."""
