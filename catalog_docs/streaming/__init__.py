"""Streaming jobs over snapshot rows as they land."""
