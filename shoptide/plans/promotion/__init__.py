"""Performance metrics for app promotion channels."""
