"""Incrementally recompute an order-dependent rule so its results stay exact when events arrive out of order."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.changes import get_added_rows, to_changelog, compute_changelog
from shoptide.operators.frames import union_all
from shoptide.operators.periods import Periods
from shoptide.operators.skew import Salting
from shoptide.session import cached, run_concurrently
from shoptide.sinks.tables import Table
from shoptide.streaming.deadlines import Deadline

_MARGIN_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class IncrementalRecomputer:
    """Reruns a batch ``rule`` on the keys and time ranges affected by new events, and writes the changes.

    A late event can invalidate a result as well as produce one, so events are stored in ``history`` and the
    outputs support retractions. The rule returns rows with a ``tag`` that routes them to one of ``outputs``,
    which all share the same columns and time column. A result may depend on events with the same key within
    ``reach`` seconds of its timestamp.

    If ``chained``, a result may also depend on results up to ``reach`` seconds earlier, so a change can
    propagate indefinitely. The rule must then emit a row for everything that later results depend on. Once
    the recomputed and stored results match for longer than ``reach``, they also match beyond that point, so
    the recomputed range is expanded until they match at its boundaries.

    ``deadlines`` withhold results such as timeouts from their output until the deadline passes.
    """

    history: Table
    outputs: Mapping[str, Table]
    rule: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    reach: int
    chained: bool = False
    deadlines: Sequence[Deadline] = ()

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch of events to the history and update the outputs."""
        self.history.write(events, batch_id)
        # Rules scan their input several times; reading the stored copy enables column pruning on each scan.
        events = self.history.batch(batch_id)
        if batch_id:
            self._revise(events, batch_id)
            return
        changes = to_changelog(self._judged(events, batch_id))
        with cached(changes, eager=True) if len(self._tables) > 1 else nullcontext():
            write_by_tag(changes, self._tables, batch_id)

    def results(self) -> DataFrame:
        """Return all output rows with a leading ``tag`` column, including pending results as if the input had ended."""
        tables = [
            *self.outputs.items(),
            *((deadline.tag, deadline.waiting) for deadline in self.deadlines),
        ]
        return union_all(_with_tag(table.read(), tag) for tag, table in tables)

    @property
    def _tables(self) -> dict[str, Table]:
        return dict(self.outputs) | {
            deadline.waiting.layout.name: deadline.waiting
            for deadline in self.deadlines
        }

    def _judged(self, events: DataFrame, batch_id: int) -> DataFrame:
        results = self.rule(events)
        for deadline in self.deadlines:
            results = deadline.hold_back(results, batch_id)
        return results

    def _revise(self, events: DataFrame, batch_id: int) -> None:
        # Prune files by the whole batch's time ranges, then filter rows by each key's own range.
        affected_periods = Periods.of(events)
        key_ranges = events.groupBy(*self.keys).agg(
            F.min("ts").alias("_first"), F.max("ts").alias("_last")
        )
        margin = (self.reach + 1) * _MARGIN_GROWTH_FACTOR if self.chained else 0
        while not self._try_margin(
            events, key_ranges, affected_periods, margin, batch_id
        ):
            margin *= _MARGIN_GROWTH_FACTOR

    def _try_margin(
        self,
        events: DataFrame,
        key_ranges: DataFrame,
        affected_periods: Periods,
        margin: int,
        batch_id: int,
    ) -> bool:
        """Update results within ``margin`` seconds of the events, or return False if changes propagate further."""
        time_col = next(iter(self.outputs.values())).layout.time
        padding = margin + self.reach + 1
        periods = affected_periods.widened(padding)
        history_df = self.history.read(batch_id, periods.widened(self.reach))
        salting = Salting(history_df.unionByName(events), self.keys)

        def filter_to_key_ranges(df: DataFrame, column: str, seconds: int) -> DataFrame:
            return salting.join(df, key_ranges, "inner").filter(
                _within_time_range(column, seconds)
            )

        stored_df = union_all(
            _with_tag(
                get_added_rows(
                    table.last_changes(
                        filter_to_key_ranges(
                            table.log(batch_id, periods), time_col, padding
                        )
                    )
                ).drop("batch"),
                tag,
            )
            for tag, table in self._tables.items()
        )
        rule_input = events.unionByName(
            filter_to_key_ranges(history_df, "ts", padding + self.reach).drop(
                "_first", "_last"
            )
        )
        with cached(rule_input):
            recomputed_df = filter_to_key_ranges(
                self._judged(rule_input, batch_id).filter(periods.cover(time_col)),
                time_col,
                padding,
            )
            with cached(
                compute_changelog(stored_df, recomputed_df.select(*stored_df.columns)),
                eager=True,
            ) as changes:
                within_margin = affected_periods.widened(margin).cover(
                    time_col
                ) & _within_time_range(time_col, margin)
                if self.chained and not changes.filter(~within_margin).isEmpty():
                    return False
                for deadline in self.deadlines:
                    changes = deadline.release(changes, batch_id)
                write_by_tag(changes, self._tables, batch_id)
                return True


def write_by_tag(df: DataFrame, tables: Mapping[str, Table], batch_id: int) -> None:
    """Write each row to the table matching its ``tag``."""

    def write(tag: str) -> None:
        tables[tag].write(df.filter(F.col("tag") == tag), batch_id)

    run_concurrently(df.sparkSession, *[partial(write, tag) for tag in tables])


def _with_tag(df: DataFrame, tag: str) -> DataFrame:
    return df.select(F.lit(tag).alias("tag"), "*")


def _within_time_range(time_col: str, seconds: int) -> Column:
    return F.col(time_col).between(F.col("_first") - seconds, F.col("_last") + seconds)
