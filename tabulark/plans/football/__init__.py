"""Football: combine match files from multiple seasons into one table."""
