"""functions of clicklens."""
