"""Approximate queries with documented error bounds, computed from sketches far smaller than the input data."""
