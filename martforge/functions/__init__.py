"""Column-level helpers: exact rounding, calendar names, JSON payload fields, size text."""
