"""Report plans over the venue tables."""
