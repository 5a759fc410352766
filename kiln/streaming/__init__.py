"""Structured Streaming loads: screening and staging rows as they land."""
