"""Nearest neighbour search by Euclidean distance, using vantage-point trees."""

from tillworks.llm.neighbours.index import VectorIndex

__all__ = ["VectorIndex"]
