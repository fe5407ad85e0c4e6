"""Structured Streaming jobs: landing pages as they arrive and answering new selections."""
