"""Data quality reports on missing, invalid, duplicate or restated input data."""
