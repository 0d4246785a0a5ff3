"""Readers for stored tables, feed files, archives, HTML descriptions, media manifests and CSV."""
