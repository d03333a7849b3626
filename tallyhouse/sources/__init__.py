"""Data sources and sinks: extracts, late-arriving deliveries, scratch storage and persisted tables."""
