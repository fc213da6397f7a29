"""Structured Streaming loads for feeds that arrive incrementally rather than as complete snapshots."""
