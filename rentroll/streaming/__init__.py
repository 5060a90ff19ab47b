"""Reports kept up to date from streams."""
