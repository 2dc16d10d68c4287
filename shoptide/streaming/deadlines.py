"""Event-time timers: hold results until their deadline passes, whether or not their key receives more rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.changes import RETRACT, to_changelog
from shoptide.operators.frames import union_all
from shoptide.sinks.tables import Table
from shoptide.streaming.state import EventTimeTracker


@dataclass(frozen=True)
class Deadline:
    """Buffers results with ``tag`` in the ``waiting`` table until the clock is more than ``wait`` past their time.

    Pending results are tagged with that table's name.
    """

    tag: str
    waiting: Table
    wait: int
    clock: EventTimeTracker

    def hold_back(self, results: DataFrame, batch_id: int) -> DataFrame:
        """Tag results as pending if their deadline has not passed by the end of the batch."""
        is_expired = self.clock.is_past(
            F.col(self.waiting.layout.time) + self.wait, batch_id + 1
        )
        is_pending = (F.col("tag") == self.tag) & ~is_expired
        return results.withColumn(
            "tag", F.when(is_pending, self.waiting.layout.name).otherwise(F.col("tag"))
        )

    def release(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Extend the changelog to move unretracted pending results that expire in this batch to their output."""
        expired_df = self.waiting.read(batch_id, self.clock.swept(batch_id, self.wait))
        expired_df = expired_df.withColumn("tag", F.lit(self.waiting.layout.name))
        return apply_expirations(
            changes, expired_df, self.waiting.layout.key, {"tag": F.lit(self.tag)}
        )


def apply_expirations(
    changes: DataFrame,
    expired_df: DataFrame,
    key_cols: Sequence[str],
    updates: Mapping[str, Column],
) -> DataFrame:
    """Extend a changelog to apply ``updates`` to the stored rows in ``expired_df`` that it doesn't already retract."""
    join_key = F.struct(*key_cols).alias("_key")
    retracted_keys = changes.filter(F.col("op") == RETRACT).select(join_key)
    remaining = (
        expired_df.select("*", join_key)
        .join(retracted_keys, "_key", "left_anti")
        .drop("_key")
    )
    return union_all(
        [
            changes,
            to_changelog(remaining, F.lit(False)),
            to_changelog(remaining.withColumns(dict(updates))),
        ]
    )
