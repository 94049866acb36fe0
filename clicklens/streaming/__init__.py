"""streaming of clicklens."""
