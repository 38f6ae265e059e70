"""Diagnostics for clustering quality and the effects of feature encoding."""
