"""Structured Streaming jobs driven by arriving e-mails."""
