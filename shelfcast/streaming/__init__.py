"""Structured Streaming jobs that incrementally update stored tables as uploads and files arrive."""
