"""Batch jobs that read and update persisted state and can be rerun after an interruption."""
