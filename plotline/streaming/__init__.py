"""Structured Streaming jobs that keep the clean history and its reports current as rows arrive."""
