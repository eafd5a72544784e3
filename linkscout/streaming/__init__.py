"""Structured Streaming jobs that keep tables up to date and restart without loss or duplicates.

Each ``start_`` function takes a streaming DataFrame and an output directory, and returns its active
queries. Without a trigger ``interval``, the queries process all available data and stop.
"""
