"""Classification of sky objects as galaxies, quasars or stars from their magnitudes and redshift."""
