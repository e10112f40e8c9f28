"""Readers and writers: input tables, stored round state, result layouts and GEXF."""
