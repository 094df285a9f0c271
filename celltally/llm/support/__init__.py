"""Shared corpus utilities: batching, word arrays, shuffle messages and connected components."""
