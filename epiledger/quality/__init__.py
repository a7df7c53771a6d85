"""Checks for invalid, late or inconsistent data in the reports and the population register."""
