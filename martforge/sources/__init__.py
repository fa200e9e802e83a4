"""Table schemas, reads with declared schemas, and versioned table publishing."""
