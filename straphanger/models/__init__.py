"""Forecasting, imputation and clustering models trained on stored trips."""
