"""State stored with each student snapshot so that the next one can be built incrementally."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillworks.operators.maintenance import highest_id
from tillworks.sources.releases import Release
from tillworks.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ChangeLedger:
    """Tracks the ``change_id`` values ``applied`` so far, if any, and the next never-used student id.

    Changes can arrive late, so a high-water mark on ``change_id`` is not enough to identify pending changes.
    """

    applied: DataFrame | None
    next_id: int

    @classmethod
    def of(
        cls, warehouse: Warehouse, students: DataFrame, next_id: int | None = None
    ) -> ChangeLedger:
        """Load the ledger published with the student table, or create one. ``next_id`` overrides the stored value."""
        previous_release = warehouse.revision_of("student")
        if next_id is None:
            next_id = (
                previous_release and previous_release.state.get("next_id")
            ) or highest_id(students, "id") + 1
        return cls(
            _read_applied_change_ids(previous_release) if previous_release else None,
            next_id,
        )

    def pending(self, change_log: DataFrame) -> DataFrame:
        """Return the changes that have not been applied yet."""
        return (
            change_log
            if self.applied is None
            else change_log.join(self.applied, "change_id", "left_anti")
        )

    def carry_into(self, release: Release, inserted_count: int = 0) -> None:
        """Write the ledger to a new release. That release's own changes are tracked in its ``applied`` table."""
        release.state["next_id"] = self.next_id + inserted_count
        if self.applied is not None:
            release.write("applied_earlier", self.applied)


def _read_applied_change_ids(release: Release) -> DataFrame | None:
    id_dfs = [
        release[name].select("change_id")
        for name in ("applied", "applied_earlier")
        if name in release.tables
    ]
    return reduce(DataFrame.union, id_dfs) if id_dfs else None
