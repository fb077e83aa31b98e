"""Replay a mixed change log with sorts, joins and aggregations, matching the result of applying it sequentially.

Three invariants allow the ordered log to be processed in parallel:

* Ids are never reused, so an insert's id is determined by its rank among the inserts.
* An update overwrites every field and a delete is final, so only a student's latest update and latest delete
  matter, and only if they came after the student was inserted.
* A rename does not change the code, so only the latest rename for the student's final code matters, and only
  if it came after the student's last write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, lower, struct, when

from tillworks.operators.grouping import count_by, latest_by, drop_null_keys
from tillworks.operators.joins import find_hot_keys, lookup_join
from tillworks.operators.maintenance import insert_rows
from tillworks.operators.ranking import with_position, with_running_total
from tillworks.plans.students.changes import (
    FIELDS,
    OPS,
    distinct_inserts,
    last_edits,
    of_kind,
)
from tillworks.session import create_local_dataframe
from tillworks.sources.scratch import checkpoint_dataframe


class ChangeReplay:
    """The result of applying ``accepted`` changes to the student table in ``change_id`` order.

    Inserts are assigned ids starting at ``next_id``, which defaults to the highest existing id plus one.
    """

    def __init__(
        self, students: DataFrame, changes: DataFrame, next_id: int | None = None
    ) -> None:
        self._changes = changes
        # Build the initial version of every student. ``change_id`` identifies the insert, or is null for existing rows.
        existing = students.select(
            "id", lit(None).cast("long").alias("change_id"), *FIELDS
        )
        self._everyone = insert_rows(
            existing, distinct_inserts(changes), "id", ["change_id"], next_id
        ).table

    def students(self) -> DataFrame:
        """Return the final state of all students that were not deleted."""
        first_write = struct("change_id", *FIELDS)
        last_write = when(
            _is_after_write("last_update.change_id", "change_id"), col("last_update")
        ).otherwise(first_write)
        active_students = (
            self._everyone.join(last_edits(self._changes), "id", "left")
            .filter(~_is_after_write("last_delete", "change_id"))
            .select("id", last_write.alias("written"))
            .select("id", "written.*")
        )
        renames = self._log("rename").selectExpr(
            "code_key", "change_id AS renamed_at", "name AS new_name"
        )
        codes = self._everyone.select("code").unionByName(
            self._log("update").select("code")
        )
        with_renames = lookup_join(
            _with_code_key(active_students),
            latest_by(renames, ["code_key"], ["renamed_at"]),
            ["code_key"],
            hot_keys=find_hot_keys(_with_code_key(codes), ["code_key"]),
        )
        final_name = when(
            _is_after_write("renamed_at", "change_id"), col("new_name")
        ).otherwise(col("name"))
        return with_renames.withColumn("name", final_name).select("id", *FIELDS)

    def affected_rows(self) -> DataFrame:
        """Return the ``n_rows`` inserted or matched per ``op``, counted as of the time each change was applied."""
        all_students = _with_code_key(self._everyone)
        inserts = all_students.filter("change_id IS NOT NULL").selectExpr(
            "change_id", "'insert' AS op", "code_key"
        )
        effective_changes = checkpoint_dataframe(self._effective_edits()).unionByName(
            inserts, allowMissingColumns=True
        )
        renames = self._log("rename").select("code_key", "change_id").distinct()
        rename_counts = _code_counts_at_renames(
            all_students.filter("change_id IS NULL"), effective_changes, renames
        )
        zeros = create_local_dataframe(
            effective_changes.sparkSession,
            [(op, 0) for op in OPS],
            "op string, n_rows bigint",
        )
        counts = zeros.union(effective_changes.selectExpr("op", "1")).union(
            rename_counts.selectExpr("'rename'", "holders")
        )
        return counts.groupBy("op").agg(F.sum("n_rows").alias("n_rows"))

    def _log(self, *ops: str) -> DataFrame:
        return _with_code_key(of_kind(self._changes, *ops))

    def _effective_edits(self) -> DataFrame:
        """Return the updates and deletes that matched a student, with the student's code before and after."""
        edits = self._log("update", "delete").selectExpr(
            "student_id AS id",
            "change_id",
            "op",
            "if(op = 'update', code_key, NULL) AS code_key",
        )
        hot_keys = find_hot_keys(edits, ["id"])
        initial_rows = _with_code_key(self._everyone).selectExpr(
            "id", "change_id AS born_at", "code_key AS first_code"
        )
        matched_edits = lookup_join(
            edits.distinct(), initial_rows, ["id"], "inner", hot_keys
        )
        ordered_edits = with_position(
            matched_edits.filter(_is_after_write("change_id", "born_at")),
            ["id", "change_id"],
        )

        first_deletes = (
            ordered_edits.filter("op = 'delete'")
            .groupBy("id")
            .agg(F.min("change_id").alias("died_at"))
        )
        with_first_delete = lookup_join(
            ordered_edits, first_deletes, ["id"], "left", hot_keys
        )
        effective_edits = with_first_delete.filter(
            "died_at IS NULL OR change_id <= died_at"
        )
        previous_edits = ordered_edits.selectExpr(
            "id", "position + 1 AS position", "struct(code_key) AS previous"
        )
        return effective_edits.join(
            previous_edits, ["id", "position"], "left"
        ).selectExpr(
            "change_id",
            "op",
            "code_key",
            "if(previous IS NULL, first_code, previous.code_key) AS former_code",
        )


def _code_counts_at_renames(
    existing: DataFrame, effective_changes: DataFrame, renames: DataFrame
) -> DataFrame:
    """Return partial counts in ``holders`` that sum to the number of students matched across all renames.

    A rename matches the existing students with its code, plus those who gained the code before the rename,
    minus those who lost it. Only these deltas need to be sorted.
    """
    renames_per_code = count_by(renames, ["code_key"]).withColumnRenamed(
        "count", "renames"
    )
    initial_counts = count_by(existing, ["code_key"]).join(renames_per_code, "code_key")

    code_changes = effective_changes.filter("NOT (code_key <=> former_code)")
    deltas = code_changes.selectExpr(
        "change_id", "stack(2, code_key, 1, former_code, -1) AS (code_key, step)"
    )
    # Offset each code's deltas after its last change, so that one global running total works for all codes.
    resets = deltas.groupBy("code_key").agg((-F.sum("step")).alias("step"))
    timeline = deltas.unionByName(renames.withColumn("step", lit(0))).unionByName(
        resets, allowMissingColumns=True
    )
    order_by = ["code_key", asc_nulls_last("change_id")]
    running_totals = with_running_total(
        drop_null_keys(timeline, ["code_key"]), order_by, "step", "holders"
    )
    totals_at_renames = running_totals.filter(
        "step = 0 AND change_id IS NOT NULL"
    ).select("holders")
    return totals_at_renames.union(initial_counts.selectExpr("count * renames"))


def _with_code_key(df: DataFrame) -> DataFrame:
    return df.withColumn("code_key", lower("code"))


def _is_after_write(change_col: str, write_col: str) -> Column:
    """Check that the change exists and came after the write. ``write_col`` is null for rows that predate the log."""
    return expr(f"coalesce({change_col} > {write_col}, {change_col} IS NOT NULL)")
