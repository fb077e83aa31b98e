"""Near-duplicate detection using a Jaccard similarity join on word shingles."""

from tillworks.llm.near_duplicates.join import (
    keep_one_per_class,
    near_duplicate_classes,
)
from tillworks.llm.near_duplicates.minhash import JaccardTest

__all__ = ["JaccardTest", "keep_one_per_class", "near_duplicate_classes"]
