"""Descriptive analytics on the typed reports: rates, rankings, time series and sketches."""
