"""Reusable DataFrame transformations: cleansing, keys, joins and profiling."""
