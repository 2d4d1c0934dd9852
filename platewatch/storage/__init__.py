"""Storage utilities: paths, shared scratch space and crash-safe table replacement."""
