"""Outbreak models: smoothing, curve fitting, forecasting and estimation of unobserved cases."""
