"""Compact per-document summaries of the spans detected by a scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform


def span_summary(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Summarise an ordered array of structs with ``kind``, ``start``, ``end`` and ``base``.

    Base spans are those detected by a fixed rule alone. Returns the columns ``n_<kind>`` (base span count per kind),
    ``base_sha256`` (a digest of the base spans, for comparing scans) and ``spans`` (all spans as ``kind:start:end,...``).
    """
    base_spans = F.filter(spans, lambda span: span.base)

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, base_kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
