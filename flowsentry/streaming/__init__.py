"""Structured Streaming jobs: subscribe, decode, score and deliver verdicts."""
