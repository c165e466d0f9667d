"""Input readers, and writers for exports and persisted tables."""
