"""Lightweight models that assist clerks: customer matching, quantity anomaly detection and outflow forecasting."""
