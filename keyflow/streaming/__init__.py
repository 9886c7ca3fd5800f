"""Structured Streaming forms of the keyed, ordered and windowed operators."""
