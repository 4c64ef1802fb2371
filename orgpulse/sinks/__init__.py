"""Output sinks: persisted tables in a target folder, and shared scratch storage."""
