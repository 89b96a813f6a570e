"""Reports on browsing and purchasing behaviour."""
