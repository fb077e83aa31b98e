"""Resample a corpus to target domain weights using soft domain assignments. No Python runs on executors."""

from tillworks.llm.mixing.domains import DomainClassifier
from tillworks.llm.mixing.mixture import Mixture

__all__ = ["DomainClassifier", "Mixture"]
