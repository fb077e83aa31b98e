"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

from tillworks.session import create_local_dataframe

# Null, empty, whitespace-only, single-character and non-ASCII texts; null and duplicate IDs; a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "x"),
    (9005, "naïve 😀 東京 \x00 text"),
    (None, "a text that has no id at all"),
    (9006, "one id"),
    (9006, "with two texts"),
    (9007, "the same row twice"),
    (9007, "the same row twice"),
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "digest",
    "key",
    "row",
    "label",
    "score",
    "spans",
    "rate",
    "copies",
    "node",
    "data",
    "assign",
    "odd.name",
)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi nu re sa ti vo"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose column name collisions."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_local_dataframe(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).coalesce(num_partitions)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")
