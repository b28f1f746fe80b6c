"""Forecast verification, and models for bias correction, imputation and rain prediction."""
