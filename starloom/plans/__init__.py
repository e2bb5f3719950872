"""Whole steps of the load: marks, silver, dimensions, fact and the refresh run."""
