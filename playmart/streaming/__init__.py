"""Structured Streaming jobs over the listening log: windows, de-duplication, users, matching, sessions."""
