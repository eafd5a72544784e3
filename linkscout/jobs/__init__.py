"""Batch jobs that compose operators and write their outputs. Safe to rerun if interrupted."""
