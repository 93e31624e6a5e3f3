"""Geospatial analysis of station locations."""
