"""Continuous loads: landed files arrive as a stream of listing rows."""
