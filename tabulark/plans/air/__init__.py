"""Air-quality pipeline that computes regional pollution statistics from a sensor archive."""
