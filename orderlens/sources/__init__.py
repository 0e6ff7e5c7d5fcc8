"""Sources: stored tables, delivered CSV order files and the order message log."""
