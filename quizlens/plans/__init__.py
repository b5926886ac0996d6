"""Whole jobs over a folder of tables, and the iterative clustering loops."""
