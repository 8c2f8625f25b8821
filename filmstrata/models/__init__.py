"""Forecasting, classification, segmentation and recommendation models trained on the catalogue."""
