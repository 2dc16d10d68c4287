"""Pattern matching over per-key event sequences, with a time limit."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import MICROS, to_epoch_micros
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.timeline import Timeline, next_non_null
from shoptide.session import truncate_lineage

MATCHED = "matched"
BROKEN = "broken"
TIMEOUT = "timeout"
OUTCOMES = (MATCHED, BROKEN, TIMEOUT)


@dataclass(frozen=True)
class Step:
    """One step of an event pattern. ``condition`` is a Column or a SQL expression string.

    A relaxed step matches the first later event that satisfies the condition. A strict step must match
    the immediately following event.
    """

    name: str
    condition: Column | str
    strict: bool = False

    @property
    def fits(self) -> Column:
        return F.coalesce(
            (
                F.expr(self.condition)
                if isinstance(self.condition, str)
                else self.condition
            ),
            F.lit(False),
        )


def match_sequence(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Step],
    within: float,
    time: str = "ts",
    ties: Sequence[str] = ("seq",),
    values: Sequence[str] = (),
    unique: bool = True,
    ending: str | None = None,
) -> DataFrame:
    """Return one match attempt for each event that satisfies the first step. Attempts may share events.

    An attempt considers the subsequent events of its key, ordered by ``time`` and then ``ties``, that occur
    less than ``within`` seconds after it starts. Pass ``unique=False`` if those columns do not uniquely
    identify a row. The output has the first event's columns, plus:

    * for each later step, a struct named after the step with its event's ``time`` and ``values``, or null;
    * ``steps_matched``;
    * ``outcome``: ``matched``, ``broken`` if a strict step saw a non-matching event, or otherwise ``timeout``;
    * if ``ending`` is set, a column of that name with the event that completed or broke the attempt, or null.

    Steps are resolved in reverse: each scan propagates the rest of the match back to earlier
    events, so the cost per step is linear even when many attempts overlap.
    """
    if len(steps) < 2:
        raise ValueError("a sequence needs at least two steps")
    df = drop_null_rows(events, *keys, time)
    df = df.withColumn(
        "_at", to_epoch_micros(F.col(time), events.schema[time].dataType)
    )
    if not any(step.strict for step in steps[1:]):
        df = df.filter(reduce(or_, [step.fits for step in steps]))
    if not unique:
        df = truncate_lineage(df.withColumn("_copy", F.monotonically_increasing_id()))
        ties = [*ties, "_copy"]

    timeline = Timeline(df, keys, ["_at", *ties])
    suffix_cols = []
    for index, step in reversed(list(enumerate(steps))[1:]):
        candidate = F.struct(
            "_at",
            step.fits.alias("fits"),
            F.struct(time, *values).alias("event"),
            *suffix_cols,
        )
        timeline = timeline.scan(
            **{
                f"_step{index}": next_non_null(
                    candidate if step.strict else F.when(step.fits, candidate)
                )
            }
        )
        suffix_cols = [F.col(f"_step{index}").alias("rest")]

    candidate = F.col("_step1")
    is_matched = F.lit(True)
    is_broken = F.lit(False)
    steps_matched = F.lit(1)
    match_cols = []
    last_event = F.lit(None)
    for step in steps[1:]:
        is_eligible = is_matched & F.coalesce(
            candidate["_at"] - F.col("_at") < int(within * MICROS), F.lit(False)
        )
        last_event = F.when(is_eligible, candidate["event"]).otherwise(last_event)
        is_matched = is_eligible & candidate["fits"]
        is_broken = is_broken | (is_eligible & ~candidate["fits"])
        steps_matched += is_matched.cast("int")
        match_cols.append(F.when(is_matched, candidate["event"]).alias(step.name))
        candidate = candidate["rest"]
    outcome = F.when(is_matched, MATCHED).when(is_broken, BROKEN).otherwise(TIMEOUT)
    if ending:
        match_cols.append(F.when(is_matched | is_broken, last_event).alias(ending))
    attempts = timeline.rows.filter(steps[0].fits)
    return attempts.select(
        *events.columns,
        *match_cols,
        steps_matched.alias("steps_matched"),
        outcome.alias("outcome"),
    )


def match_stages(
    events: DataFrame,
    keys: Sequence[str],
    stage_col: str,
    stages: Sequence[str],
    within: float,
    time: str = "ts",
    ties: Sequence[str] = ("seq",),
) -> DataFrame:
    """Run ``match_sequence`` with one relaxed step per stage, where stages are distinct values of ``stage_col``.

    Events with the same timestamp are ordered by stage, since their actual order is unknown.
    """
    stage_index = F.array_position(F.lit(list(stages)), F.col(stage_col))
    stage_events = events.filter(F.col(stage_col).isin(*stages)).withColumn(
        "_stage", stage_index
    )
    steps = [Step(name, F.col(stage_col) == name) for name in stages]
    return match_sequence(
        stage_events, keys, steps, within, time, ties=["_stage", *ties]
    ).drop("_stage")
