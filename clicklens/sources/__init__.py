"""sources of clicklens."""
