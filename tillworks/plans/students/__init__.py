"""Queries and change log processing for the student table."""
