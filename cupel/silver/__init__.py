"""Silver layer: typed, decoded transactions, stricter decoding variants, and data-quality checks."""
