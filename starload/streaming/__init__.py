"""Structured Streaming jobs.

Each job takes a checkpoint directory and resumes from it. By default a job stops after processing
all available data; with ``trigger_interval="10 seconds"`` it keeps running.
"""
