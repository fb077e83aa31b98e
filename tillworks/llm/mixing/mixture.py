"""Fit per-document sampling rates and sample the resulting mixture.

Document ``i`` has ``t[i]`` tokens and belongs to domain ``d`` with probability ``p[i, d]``. At rates ``r``, the
domain's expected token count is ``sum(r[i] * t[i] * p[i, d])``. The rates minimise the squared errors of these totals,
each divided by the domain's available tokens, subject to ``0 <= r <= max_rate``.

With each document's step scaled by its token count, the gradient is the posterior-weighted average of the domains'
relative errors, and a step size of 1 always converges. Nesterov momentum speeds up convergence when domains overlap.
Each step is a single aggregation that returns one value per domain; the rates are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.mixing.domains import DomainClassifier
from tillworks.llm.tables import row_key, materialize_to_storage

# The default budget uses at most this fraction of the tokens that the scarcest domain can supply at the maximum rate.
HEADROOM = 0.9

STEPS_PER_CHECKPOINT = 8

# Stop early after this many consecutive steps with negligible change in the totals.
MAX_STALLED_STEPS = 3


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` for ``docs``, with the target and expected token counts per domain."""

    docs: DataFrame
    rates: DataFrame
    wanted_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        targets: Mapping[str, float],
        budget: float | None = None,
        max_rate: float = 4.0,
        tolerance: float = 1e-3,
        max_steps: int = 200,
        headroom: float = HEADROOM,
    ) -> Mixture:
        """Allocate ``budget`` tokens across the classifier's domains in proportion to ``targets`` (0 if missing).

        The default budget is the corpus size, reduced if a domain has too few tokens. Fitting stops when every total
        is within the relative ``tolerance``, or when the totals stall because the targets are infeasible, in which
        case ``expected_tokens`` holds the closest mixture. If no domain has a target, all rates remain 1.
        With a ``headroom`` of 1, the default budget is the largest that the scarcest domain allows.
        """
        if min(targets.values(), default=0) < 0 or max_rate <= 0 or (budget or 0) < 0:
            raise ValueError(
                "targets and budget must not be negative, and the highest rate must be positive"
            )
        memberships = materialize_to_storage(
            classifier.memberships(docs), "memberships"
        ).withColumn("rate", lit(1.0))
        target_tokens = expected_tokens = available_tokens = _expected_tokens(
            memberships, len(classifier.domains)
        )
        weights = [
            targets.get(domain, 0) * (tokens > 0)
            for domain, tokens in zip(classifier.domains, available_tokens, strict=True)
        ]
        if any(weights):
            shares = [weight / sum(weights) for weight in weights]
            if budget is None:
                limits = (
                    headroom * max_rate * tokens / share
                    for tokens, share in zip(available_tokens, shares, strict=True)
                    if share
                )
                budget = min(sum(available_tokens), *limits)
            target_tokens = [share * budget for share in shares]
            memberships, expected_tokens = _optimize_rates(
                memberships,
                available_tokens,
                target_tokens,
                max_rate,
                tolerance,
                max_steps,
            )
        tokens_by_domain = (
            dict(zip(classifier.domains, totals, strict=True))
            for totals in (target_tokens, expected_tokens)
        )
        return cls(docs, memberships, *tokens_by_domain)

    def plan(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, domain ``posteriors``, ``rate`` and the sampled number of ``copies`` per row."""
        joined = self.docs.select("doc_id", row_key().alias("key")).join(
            self.rates, "key"
        )
        posteriors = map_from_arrays(
            lit(list(self.wanted_tokens)).cast("array<string>"), "posteriors"
        )
        return joined.select(
            "doc_id",
            col("n_tokens").cast("long"),
            posteriors.alias("posteriors"),
            "rate",
            _copies(seed),
        )

    def draw(self, seed: int = 0) -> DataFrame:
        """Return the resampled corpus with all its columns, repeating each row as specified by ``plan``.

        A rate of 2.3 gives two copies, plus a third with probability 0.3. Sampling is deterministic given id, text and
        seed, so duplicate rows and reruns get the same number of copies. Texts with no tokens add nothing to the
        totals, but are sampled like any other.
        """
        keyed_docs = self.docs.select(row_key().alias("key"), struct("*").alias("row"))
        joined = keyed_docs.join(self.rates.select("key", _copies(seed)), "key")
        return joined.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )


def _optimize_rates(
    memberships: DataFrame,
    available_tokens: list[float],
    target_tokens: list[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Run accelerated projected gradient descent from uniform rates, resetting momentum whenever the loss increases."""

    def compute_relative_errors(totals: Sequence[float]) -> list[float]:
        return [
            (total - target) / (tokens or 1)
            for total, target, tokens in zip(
                totals, target_tokens, available_tokens, strict=True
            )
        ]

    def compute_loss(totals: Sequence[float]) -> float:
        return sum(
            error**2 * tokens
            for error, tokens in zip(
                compute_relative_errors(totals), available_tokens, strict=True
            )
        )

    def is_close(
        totals: Sequence[float], targets: Sequence[float], rtol: float
    ) -> bool:
        return all(
            abs(total - target) <= rtol * (target or sum(targets))
            for total, target in zip(totals, targets, strict=True)
        )

    initial_rate = min(sum(target_tokens) / sum(available_tokens), max_rate)
    memberships = memberships.withColumns(
        {"rate": lit(float(initial_rate)), "previous": lit(float(initial_rate))}
    )
    totals = prev_totals = [initial_rate * tokens for tokens in available_tokens]
    steps_since_restart = stalled_steps = 0
    for step in range(1, max_steps + 1):
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Totals are linear in the rates, so the lookahead totals can be extrapolated without another pass over the data.
        errors = compute_relative_errors(
            [
                curr + momentum * (curr - prev)
                for curr, prev in zip(totals, prev_totals, strict=True)
            ]
        )
        gradient = sum(col("posteriors")[i] * error for i, error in enumerate(errors))
        updated_rate = (
            col("rate") + momentum * (col("rate") - col("previous")) - gradient
        )
        projected_rate = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        memberships = memberships.withColumns(
            {"rate": projected_rate, "previous": col("rate")}
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            memberships = materialize_to_storage(memberships, "rates")

        prev_totals, totals = totals, _expected_tokens(
            memberships, len(available_tokens)
        )
        stalled_steps = (
            stalled_steps + 1 if is_close(totals, prev_totals, tolerance / 10) else 0
        )
        if (
            is_close(totals, target_tokens, tolerance)
            or stalled_steps == MAX_STALLED_STEPS
        ):
            break
        steps_since_restart = (
            0
            if compute_loss(totals) > compute_loss(prev_totals)
            else steps_since_restart + 1
        )
    return memberships, totals


def _expected_tokens(memberships: DataFrame, num_domains: int) -> list[float]:
    tokens = col("rate") * col("rows") * col("n_tokens")
    totals = (
        zeroifnull(F.sum(tokens * col("posteriors")[i])) for i in range(num_domains)
    )
    return memberships.agg(array(*totals).cast("array<double>")).first()[0]


def _copies(seed: int) -> Column:
    uniform_sample = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2.0**53
    return floor(col("rate") + uniform_sample).cast("int").alias("copies")
