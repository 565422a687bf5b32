"""Structured Streaming jobs over the request log: ping ingestion, live
positions and route lifecycle. None sets a watermark: the application keeps
every valid message however late, so dropping late data would change answers."""
