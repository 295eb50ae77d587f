"""Test data, plain-Python reference implementations and comparison helpers."""
