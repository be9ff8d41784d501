"""Batch reports on stored silver rows: currencies, customers and suspicious transactions."""
