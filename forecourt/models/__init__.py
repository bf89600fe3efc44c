"""Forecasting, pricing, segmentation, recommendation and scoring models trained on the sales history."""
