"""Cleaning, tiering, aggregation and exploration of valid residential sale listings."""
