"""Readers, writers, keyed tables and iteration history."""
