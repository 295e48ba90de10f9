"""Structured Streaming jobs: message consumers, the live system and event feed monitors."""
