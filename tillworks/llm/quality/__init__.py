"""Document quality scoring by co-training on a small labelled set."""

from tillworks.llm.quality.cotraining import QualityModel, measure_documents

__all__ = ["QualityModel", "measure_documents"]
