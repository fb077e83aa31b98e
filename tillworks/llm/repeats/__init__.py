"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus."""

from tillworks.llm.repeats.removal import remove_repeats

__all__ = ["remove_repeats"]
