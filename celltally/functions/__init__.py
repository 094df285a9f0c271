"""Utilities shared by all layers: UTC time, usage measures, joins and DataFrame helpers."""
