"""Keeping mentions and pair counts current while corpus lines keep arriving."""
