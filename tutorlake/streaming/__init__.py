"""Structured Streaming landing of the event topic."""
