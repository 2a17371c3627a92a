"""Datasets for the five report pages, and precomputed aggregates for interactive slicing."""
