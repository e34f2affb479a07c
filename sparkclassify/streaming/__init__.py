"""Structured Streaming jobs: request validation and scoring, image uploads."""
