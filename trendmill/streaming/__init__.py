"""Structured Streaming jobs: mining items as they arrive, and live counts."""
