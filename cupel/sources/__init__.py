"""Sources and sinks: input tables, the topic, stored tables, the catalog and scratch space."""
