"""Structured Streaming jobs: staging landed signal lines, live site features, scoring."""
