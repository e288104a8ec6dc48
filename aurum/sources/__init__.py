"""Table reads and writes, and the parsers of landed vendor responses."""
