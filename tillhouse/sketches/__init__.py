"""Approximate metrics from fixed-size sketches, for tables too large to sort or count exactly."""
