"""Readers and writers: stored tables, landed exports and responses, versioned sinks."""
