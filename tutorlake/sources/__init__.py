"""Readers of raw feeds and the library's own table storage."""
