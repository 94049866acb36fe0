"""operators of clicklens."""
