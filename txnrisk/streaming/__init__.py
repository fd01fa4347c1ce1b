"""Structured Streaming versions of cleaning, velocity, scoring, alerting and monitoring."""
