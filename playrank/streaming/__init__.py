"""Structured Streaming jobs over the interaction log and the session telemetry."""
