"""Structured Streaming jobs that incrementally update tables from order, review and geolocation streams."""
