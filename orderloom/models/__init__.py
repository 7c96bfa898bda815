"""Clustering, grouping and prediction models for marketplace data."""
