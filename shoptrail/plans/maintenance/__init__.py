"""Jobs that repair, merge, compact and export the stored tables."""
