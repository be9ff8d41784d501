"""The producer: conform, validate, deduplicate and publish submissions to the topic, and audit their delivery."""
