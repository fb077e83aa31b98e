"""Reporting, loading and profiling for mall purchase transactions."""
