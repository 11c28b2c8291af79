"""Structured Streaming jobs over the specimen and prediction tables."""
