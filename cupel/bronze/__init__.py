"""Bronze layer: raw topic messages, with checks for data loss and duplication during ingestion."""
