"""The data model, and the sources and sinks for its tables."""
