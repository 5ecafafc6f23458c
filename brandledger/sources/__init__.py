"""I/O for raw source tables, job outputs and intermediate state."""
