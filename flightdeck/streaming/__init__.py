"""Structured Streaming jobs (``jobs``) and whole-run entry points (``queries``)."""
