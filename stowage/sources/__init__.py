"""Readers: landed delimited and JSON-lines files (as files or as line tables) and catalog tables."""
