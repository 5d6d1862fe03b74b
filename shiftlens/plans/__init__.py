"""Jobs: read the stored tables, run the operators, store or return results."""
