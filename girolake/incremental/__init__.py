"""Jobs that update stored tables incrementally as new extracts arrive, avoiding full rebuilds."""
