"""Approximate aggregates using fixed-size, mergeable sketches, which avoid the cost of shuffling every account."""
