"""Warehouse operators: DataFrame-to-DataFrame transformations."""
