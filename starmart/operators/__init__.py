"""Warehouse operators: DataFrame-to-DataFrame functions taking column names,
keys and rules as arguments."""
