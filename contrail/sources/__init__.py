"""Reading and writing landed data."""
