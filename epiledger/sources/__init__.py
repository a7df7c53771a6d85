"""Readers for the stored tables, raw report files and published results."""
