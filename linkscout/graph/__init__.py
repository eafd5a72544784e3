"""Iterative graph algorithms for analysis beyond two hops."""
