"""I/O for tables, JSON Lines, reports, saved models and versioned output folders."""
