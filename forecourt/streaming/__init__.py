"""Structured Streaming jobs that incrementally update stored tables as crawl data arrives."""
