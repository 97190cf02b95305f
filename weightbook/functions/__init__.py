"""Column expressions: parsing, storage paths, notifications and window statistics."""
