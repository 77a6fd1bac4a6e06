"""Reading and writing the source tables and the report."""
