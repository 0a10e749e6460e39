"""Structured Streaming jobs: live report totals and continuous CSV loading."""
