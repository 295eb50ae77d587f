"""Learners that fit one global demand model across all series."""
