"""Refresh runs, publishing, resuming and versioned stores built from loaded drops."""
