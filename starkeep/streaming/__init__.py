"""Structured Streaming jobs for warehouse loads and live metrics."""
