"""Readers that clean raw deliveries into typed rows, deduplicated by key."""
