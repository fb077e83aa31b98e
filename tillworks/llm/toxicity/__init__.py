"""Nearest-neighbour toxicity scoring of documents against labelled examples."""

from tillworks.llm.toxicity.classifier import ToxicityModel

__all__ = ["ToxicityModel"]
