"""The Avro record schema for messages and explicit schemas for the stored tables."""
