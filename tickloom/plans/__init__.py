"""Batch jobs that read inputs, compute features and load tables."""
