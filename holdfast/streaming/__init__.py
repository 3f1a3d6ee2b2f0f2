"""Structured Streaming jobs: request scoring, portfolio upserts and continuous monitoring."""
