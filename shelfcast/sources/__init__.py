"""Readers and writers for input tables, sales files, run folders and stored tables."""
