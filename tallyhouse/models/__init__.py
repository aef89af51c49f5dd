"""Forecasts and models fitted to sales data."""
