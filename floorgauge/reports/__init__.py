"""Reports. Each reads a warehouse's stored facts, or derives them if the source has only logs."""
