"""Sketches, forecasts and anomaly scores for feed monitoring and capacity planning."""
