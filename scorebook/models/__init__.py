"""Ratings, forecasts and clustering that require multiple passes over the data or a fitted model."""
