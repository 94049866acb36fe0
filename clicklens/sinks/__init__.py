"""sinks of clicklens."""
