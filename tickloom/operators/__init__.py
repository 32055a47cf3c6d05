"""Generic DataFrame operators for keyed time series, with no price-specific logic."""
