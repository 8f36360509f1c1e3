"""Data sources and sinks: tables, landing folders, topics and document collections."""
