"""Data sources and sinks for company datasets."""
