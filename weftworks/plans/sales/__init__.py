"""Carpet sales pipeline: builds a dense monthly panel and forecast features from raw exports."""
