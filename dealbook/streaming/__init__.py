"""Structured Streaming jobs over the opportunity export stream."""
