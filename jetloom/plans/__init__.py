"""Jobs that combine operators and write the results. Each is safe to rerun if interrupted."""
