"""Table schemas, readers, writers and run folders."""
