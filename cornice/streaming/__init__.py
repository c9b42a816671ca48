"""Structured Streaming jobs: continuous point loads and hourly station means with late rows."""
