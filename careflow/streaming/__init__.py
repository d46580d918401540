"""Structured Streaming jobs over the request feed and delivery receipts."""
