"""Modelling jobs on bar data: stock similarity, common factors, market regimes and outliers."""
