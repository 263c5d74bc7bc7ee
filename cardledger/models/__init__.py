"""Modelling jobs over the stored transactions: scoring, segmentation, forecasting and offers."""
