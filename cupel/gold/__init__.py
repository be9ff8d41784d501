"""Gold reporting layer: spending per customer and volume per currency, fully recomputed or updated incrementally."""
