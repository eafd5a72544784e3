"""Reusable row-level column expressions that run in the JVM."""
