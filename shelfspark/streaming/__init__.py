"""Resumable imports run as Structured Streaming queries."""
