"""Idempotent writers for text reports and stored tables."""
