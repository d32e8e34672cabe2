"""Table schemas, scans and versioned writes."""
