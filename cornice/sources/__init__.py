"""Readers for the raw corpus tables (listing, lines, grid strips, logs, lookups)."""
