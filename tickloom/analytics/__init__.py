"""Analytics derived from the features: signals, market and sector views, and similarity measures."""
