"""Personal data (PII) detection and masking with fixed rules and a character-level BiLSTM-CRF."""

from tillworks.llm.personal_data.detection import (
    mask_personal_data,
    rule_labelled,
    train_tagger,
    with_personal_data,
)
from tillworks.llm.personal_data.tagger import Tagger

__all__ = [
    "Tagger",
    "mask_personal_data",
    "rule_labelled",
    "train_tagger",
    "with_personal_data",
]
