"""plans of clicklens."""
