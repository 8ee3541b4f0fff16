"""Structured Streaming jobs. To resume a job, restart it with the same output directory."""
