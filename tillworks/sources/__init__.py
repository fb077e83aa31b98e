"""Readers for tables, drop folders and databases, and utilities for publishing results."""
