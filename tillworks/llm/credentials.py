"""Detect secrets and link nearby credential components. No Python runs on executors.

A credential has up to three components: an identifier, a secret and an endpoint. Some patterns are distinctive
enough to report on their own. Others, such as a user name, a short password or a host, are weak candidates:
they are reported only when a complementary component is nearby.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    inline_outer,
    length,
    lit,
    map_from_entries,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillworks.llm.tables import row_key, materialize_to_storage, text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope_break"


@dataclass(frozen=True)
class Rule:
    """A regex detection rule. Matches of a base rule are always reported, provided they also match ``proof``."""

    kind: str
    role: str
    pattern: str
    base: bool = False
    proof: str = ""


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Rule order breaks ties between findings with the same start offset.
RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}[A-Za-z0-9+/_.=-]+",
        base=True,
        proof=rf"^[A-Za-z_]+{_ASSIGNMENT_OPERATOR_PATTERN}[A-Za-z0-9+/_.=-]{{8}}",
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", base=True),
    Rule("hex", SECRET, r"[0-9a-f]{32,}", base=True),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id){_ASSIGNMENT_OPERATOR_PATTERN}[\w.@-]+",
    ),
    # An unlabelled run of 24 or more base64 characters containing digits, lowercase and uppercase letters.
    Rule(
        "blob",
        SECRET,
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+=*",
    ),
    Rule("url", ENDPOINT, r"""(?<![a-z+])[a-z+]{2,20}+://[^\s"'<>]*[\w/]"""),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}[\w.-]++(?!://)(?::\d+)?",
    ),
    # A blank line, a [section] heading or a line of dashes.
    Rule(
        "break", SCOPE_BREAK, r"\n(?=[\x20\t]*+(?:\[[^\]\n]*+\]|-{3,}+)?[\x20\t\r]*+\n)"
    ),
)

BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every row of ``docs``.

    A finding has ``kind``, ``role``, the ``start`` and exclusive ``end`` of the full match in code points, ``base``
    and ``links``, which maps each complementary role to the start of its nearest match. Two matches are complementary
    if exactly one is a secret, and linked if they share a scope and are at most ``reach`` characters apart. Base
    findings are always reported, weak ones only when linked. Matches are leftmost and do not overlap within a kind.

    Null or empty text has no findings, and duplicate rows each get their own result. Secret values are never
    returned or written to shared storage.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    matches = materialize_to_storage(
        _with_role_and_scope(_extract_rule_matches(docs)), "credential-parts"
    )
    finding = struct(
        "start", "rule", "end", "base", coalesce("links", create_map()).alias("links")
    )
    findings = (
        matches.join(
            _link_nearest_matches(matches, reach), ["key", "rule", "start"], "left"
        )
        .filter(col("base") | col("links").isNotNull())
        .groupBy("key")
        .agg(array_sort(collect_list(finding), _compare_by_position).alias("findings"))
    )
    joined = docs.select("doc_id", row_key().alias("key")).join(
        materialize_to_storage(findings, "credentials"), "key", "left"
    )
    return joined.select(
        "doc_id",
        coalesce(transform("findings", _format_finding), array()).alias("findings"),
    )


def _extract_rule_matches(docs: DataFrame) -> DataFrame:
    """Return one row per rule match in each distinct document."""
    match_cols = [
        regexp_extract_all(text_or_empty(), lit(rule.pattern), 0).alias(rule.kind)
        for rule in RULES
    ]
    extracted = docs.select("doc_id", "text", *match_cols)
    has_matches = (
        greatest(*(size(rule.kind) for rule in RULES if rule.role != SCOPE_BREAK)) > 0
    )
    spans = when(
        has_matches,
        concat(*(_steps(rule_index, rule) for rule_index, rule in enumerate(RULES))),
    )
    matches = extracted.select(
        when(has_matches, row_key()).alias("key"), spans.alias("steps")
    )
    # A non-outer explode would make Spark infer a filter that evaluates every pattern again.
    matches = (
        matches.select("key", inline_outer("steps"))
        .filter(col("rule").isNotNull())
        .distinct()
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "rule").orderBy("index")
    )
    return matches.withColumn("end", end).select(
        "key", "rule", "base", expr("end - length").alias("start"), "end"
    )


def _steps(rule_index: int, rule: Rule) -> Column:
    """Return the lengths of each match and its preceding gap. Spark exposes no offsets, so they are summed from these."""
    matches = col(rule.kind)
    gaps = F.slice(split("text", rule.pattern), 1, size(matches))

    def build_span(pair: Column, index: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            index.alias("index"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            (pair["match"].rlike(rule.proof) & lit(rule.base)).alias("base"),
        )

    spans = transform(arrays_zip(gaps.alias("gap"), matches.alias("match")), build_span)
    return when(size(matches) > 0, spans).otherwise(array())


def _with_role_and_scope(matches: DataFrame) -> DataFrame:
    """Add each match's role and scope (the number of preceding scope breaks), and drop the scope break rows."""
    is_break = col("role") == SCOPE_BREAK
    scope = count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    return (
        matches.withColumn("role", _lookup_rule_field("role", col("rule")))
        .withColumn("scope", scope)
        .filter(~is_break)
    )


def _link_nearest_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Link each match to the nearest match of each complementary role, using a range self-join.

    The join key includes a bin of ``reach`` characters. Matches of the same kind do not overlap, so each bin holds
    few matches regardless of the length of the scope.
    """

    def explode_bins(margin: int, alias: str) -> DataFrame:
        bins = sequence(
            floor((col("start") - margin) / reach), floor((col("end") + margin) / reach)
        )
        return matches.select(
            "key", "scope", explode(bins).alias("cell"), struct("*").alias(alias)
        )

    left, right = col("own"), col("other")
    distance = greatest(right.start - left.end, left.start - right.end)
    is_complementary = (left.role == SECRET) != (right.role == SECRET)
    pairs = explode_bins(reach, "own").join(
        explode_bins(0, "other"), ["key", "scope", "cell"]
    )
    # Exclude overlapping matches, so a URL is not flagged as a credential because of its own random-looking path.
    nearest = (
        pairs.filter(is_complementary & distance.between(0, reach))
        .groupBy("key", "own.rule", "own.start", "other.role")
        .agg(min_by(right.start, struct(distance, right.start)).alias("partner"))
    )
    links = map_from_entries(sort_array(collect_list(struct("role", "partner"))))
    return nearest.groupBy("key", "rule", "start").agg(links.alias("links"))


def _compare_by_position(first: Column, second: Column) -> Column:
    return (
        when(first.start == second.start, first.rule - second.rule)
        .otherwise(first.start - second.start)
        .cast("int")
    )


def _format_finding(finding: Column) -> Column:
    rule_cols = [
        _lookup_rule_field(field, finding.rule).alias(field)
        for field in ("kind", "role")
    ]
    return struct(
        *rule_cols,
        *(finding[field].alias(field) for field in ("start", "end", "base", "links")),
    )


def _lookup_rule_field(field: str, rule_index: Column) -> Column:
    return lit([getattr(rule, field) for rule in RULES])[rule_index]
