"""Readers and loaders for the input tables."""
