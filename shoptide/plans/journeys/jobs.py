"""Jobs that match event sequences and report incomplete matches."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.frames import union_all
from shoptide.operators.patterns import OUTCOMES, TIMEOUT, Step, match_sequence
from shoptide.plans.journeys.analysis import (
    CART_TIMEOUT_SECONDS,
    USER_ITEM_KEYS,
    find_cart_timeouts,
)
from shoptide.session import cached
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import BEHAVIOR, get_feed
from shoptide.sources.readers import Source
from shoptide.streaming.deadlines import Deadline
from shoptide.streaming.horizon import EventTimeHorizon
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.revision import IncrementalRecomputer, write_by_tag
from shoptide.streaming.state import RowWatermarkTracker, EventTimeTracker

CART_EVENTS = Layout(
    "events",
    "seq bigint, user_id bigint, item_id bigint, behavior string, ts bigint",
    time="ts",
)
CART_TIMEOUTS = Layout(
    "timeouts",
    "seq bigint, user_id bigint, item_id bigint, timeout_ts bigint",
    key=("seq",),
    time="timeout_ts",
)


def cart_timeout_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    limit: int = CART_TIMEOUT_SECONDS,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Report items added to the cart and not purchased within 15 minutes.

    A cart stays in ``waiting`` until event time passes its ``timeout_ts``, or with ``finish`` until the input ends,
    and then moves to ``timeouts``. A purchase made before the timeout retracts it, however late the event arrives.
    Returns the timeouts as if the input had ended.
    """
    with Job(
        spark, "cart_timeout", output, checkpoint, every, finish, limit=limit
    ) as job:
        time_tracker = EventTimeTracker(job)
        recomputer = IncrementalRecomputer(
            history=job.state(CART_EVENTS),
            outputs={TIMEOUT: job.table(CART_TIMEOUTS)},
            rule=lambda events: find_cart_timeouts(events, limit).withColumn(
                "tag", F.lit(TIMEOUT)
            ),
            keys=USER_ITEM_KEYS,
            reach=limit,
            deadlines=[
                Deadline(
                    TIMEOUT,
                    job.table(replace(CART_TIMEOUTS, name="waiting")),
                    0,
                    time_tracker,
                )
            ],
        )

        def process_batch(behavior: DataFrame, batch_id: int) -> None:
            time_tracker.advance(batch_id, behavior)
            recomputer.apply(
                behavior.filter(F.col("behavior").isin("cart", "buy")), batch_id
            )

        job.each_batch(
            process_batch,
            FeedInput(BEHAVIOR, source, [*USER_ITEM_KEYS, "behavior", "ts"]),
        )
    return recomputer.results().drop("tag")


def pattern_job(
    spark: SparkSession,
    feed: str,
    source: Source | str,
    output: str,
    checkpoint: str,
    keys: Sequence[str],
    steps: Mapping[str, str],
    within: int,
    *,
    strict: Sequence[str] = (),
    every: str | None = None,
) -> DataFrame:
    """Match a custom pattern on the stream of any feed with a ``ts`` column.

    ``steps`` maps step names to SQL conditions, in order; steps listed in ``strict`` must match the very
    next event. Each attempt is written to ``matched``, ``broken`` or ``timeout`` with its matched ``seq``
    values in ``path``, and moves between tables when a later event changes its outcome.
    """
    feed_spec = get_feed(feed)
    pattern = _build_pattern(steps, strict)
    schema = f"{feed_spec.schema}, path array<bigint>"

    def match_pattern(events: DataFrame) -> DataFrame:
        path = F.array_compact(
            F.array("seq", *[F.col(step.name)["seq"] for step in pattern[1:]])
        )
        attempts = match_sequence(events, keys, pattern, within, values=["seq"])
        return attempts.withColumns({"path": path, "tag": F.col("outcome")})

    parameters = {
        "feed": feed,
        "keys": list(keys),
        "steps": [asdict(step) for step in pattern],
        "within": within,
    }
    with Job(spark, "pattern", output, checkpoint, every, **parameters) as job:
        outputs = {
            outcome: job.table(Layout(outcome, schema, key=("seq",), time="ts"))
            for outcome in OUTCOMES
        }
        recomputer = IncrementalRecomputer(
            job.state(Layout("events", feed_spec.schema, time="ts")),
            outputs,
            match_pattern,
            keys,
            within,
        )
        job.each_batch(recomputer.apply, FeedInput(feed_spec, source, [*keys, "ts"]))
    return recomputer.results().withColumnRenamed("tag", "outcome")


def final_pattern_job(
    spark: SparkSession,
    feed: str,
    source: Source | str,
    output: str,
    checkpoint: str,
    keys: Sequence[str],
    steps: Mapping[str, str],
    within: int,
    *,
    strict: Sequence[str] = (),
    time: str = "ts",
    disorder: int = 3,
    required: Sequence[str] = (),
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Match a custom pattern on a live feed and write each attempt's outcome once, when it is final.

    ``steps`` and ``strict`` are as for ``pattern``. ``time`` is an SQL expression for event time in epoch seconds.
    An event goes to ``late`` if one at least ``disorder`` seconds newer arrived before it, and to ``quarantine`` if
    its keys, time or ``required`` fields contain a null. Attempts go to ``matched``, ``broken`` or ``timeout`` with
    their end time, and their events are then evicted from state. With ``finish`` the input is treated as complete,
    and open attempts time out.
    """
    if disorder < 1:
        raise ValueError("the disorder must be at least one second")
    feed_spec = get_feed(feed)
    pattern = _build_pattern(steps, strict)
    fields = {"seq": "bigint", **feed_spec.fields, "ts": "bigint"}
    event_schema = ", ".join(map(" ".join, fields.items()))
    non_null_fields = [
        *keys,
        *required,
        *(name for name in feed_spec.fields if name in re.findall(r"\w+", time)),
    ]

    parameters = {
        "feed": feed,
        "needed": non_null_fields,
        "steps": [asdict(step) for step in pattern],
        "within": within,
    }
    parameters |= {"time": time, "disorder": disorder}
    with Job(
        spark, "final_pattern", output, checkpoint, every, finish, **parameters
    ) as job:
        watermark_tracker = RowWatermarkTracker(job)
        late_table = job.table(Layout("late", event_schema))
        horizon = EventTimeHorizon(job, watermark_tracker, disorder - 1, event_schema)
        attempt_schema = (
            f"{event_schema}, steps_matched int, outcome string, ended_ts bigint"
        )
        outputs = {
            outcome: job.table(Layout(outcome, attempt_schema)) for outcome in OUTCOMES
        }

        def finalize_attempts(active_events: DataFrame, batch_id: int) -> DataFrame:
            attempts = match_sequence(
                active_events,
                keys,
                pattern,
                within,
                values=["is_new"],
                ending="_ending",
            )
            end_ts = F.coalesce("_ending.ts", F.col("ts") + within)
            # Later arrivals in the same second sort after the ending event, so they can't change the outcome.
            already_finalized = horizon.was_complete(end_ts - 1, batch_id) & F.isnull(
                "_ending.is_new"
            )
            finalized = attempts.filter(
                horizon.is_complete(end_ts - 1, batch_id) & ~already_finalized
            )
            return finalized.withColumns({"ended_ts": end_ts, "tag": F.col("outcome")})

        def process_batch(events: DataFrame, batch_id: int) -> None:
            is_late = F.coalesce(
                F.col("high_water") - F.col("ts") >= disorder, F.lit(False)
            )
            with cached(
                watermark_tracker.stamp(
                    events.withColumn("ts", F.expr(time).cast("bigint")), batch_id
                )
            ) as watermarked:
                late_table.write(watermarked.filter(is_late), batch_id)
                new_events = watermarked.filter(~is_late).select(
                    *fields, F.lit(True).alias("is_new")
                )
                active_events = new_events.unionByName(
                    horizon.pending(batch_id), allowMissingColumns=True
                )
                with cached(
                    finalize_attempts(active_events, batch_id), eager=True
                ) as finalized:
                    write_by_tag(finalized, outputs, batch_id)
                horizon.hand_on(active_events, F.col("ts") + within - 1, batch_id)

        job.each_batch(
            process_batch, FeedInput(feed_spec, source, non_null_fields), in_order=True
        )
    return union_all(table.read() for table in outputs.values())


def sequence_job(
    events: DataFrame,
    output: str,
    keys: Sequence[str],
    steps: Sequence[Step],
    within: float,
    **match_options,
) -> DataFrame:
    """Match a custom pattern on any event table, using the same arguments as ``match_sequence``.

    Writes the attempts to the ``matched``, ``broken`` and ``timeout`` directories under ``output`` and
    returns them all. These directories must not already exist.
    """
    output_paths = {outcome: f"{output}/{outcome}" for outcome in OUTCOMES}
    with cached(
        match_sequence(events, keys, steps, within, **match_options)
    ) as attempts:
        for outcome, path in output_paths.items():
            attempts.filter(F.col("outcome") == outcome).write.parquet(path)
    return events.sparkSession.read.schema(attempts.schema).parquet(
        *output_paths.values()
    )


def _build_pattern(steps: Mapping[str, str], strict: Sequence[str]) -> list[Step]:
    if not set(strict) <= set(steps):
        raise ValueError(
            f"the strict steps {list(strict)} are not all among {list(steps)}"
        )
    return [Step(name, condition, name in strict) for name, condition in steps.items()]
