"""Column expressions for the wire format, Avro, JSON members, UTC timestamp arithmetic and amounts."""
