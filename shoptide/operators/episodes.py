"""Group events into fixed-length episodes that start at their first event, like a per-key timer."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import floor_to
from shoptide.operators.timeline import Timeline, latest, previous_non_null

_SECONDS_PER_BLOCK = 512
_BLOCKS_PER_SUPERBLOCK = 512


def group_into_episodes(
    events: DataFrame, keys: Sequence[str], is_member: Column, length: int
) -> DataFrame:
    """Group each key's events matching ``is_member`` into episodes, ordered by ``ts`` and then ``seq``.

    A member event starts an episode if none is open, and members up to ``length`` seconds later belong to it.
    Any non-member event in that interval cancels the episode. Returns the keys, ``first_seq``, ``first_ts``,
    ``last_ts``, ``members`` and ``cancelled``.
    """
    event = F.struct("ts", "member")
    follows_recent_member = F.coalesce(
        F.col("before.member") & (F.col("ts") - F.col("before.ts") <= length),
        F.lit(False),
    )
    flagged = events.select(
        *keys, "ts", "seq", F.coalesce(is_member, F.lit(False)).alias("member")
    )

    # Episodes never span a non-member event or a gap over `length`, so the bursts between them are independent.
    bursts = (
        Timeline(flagged, keys, ["ts", "seq"])
        .scan(before=previous_non_null(event))
        .scan(
            burst=latest(F.when(F.col("member") & ~follows_recent_member, F.col("seq")))
        )
        .rows.filter(F.col("member") | follows_recent_member)
    )
    # Assign the non-member event that ends a burst to the burst's last second.
    second = F.when(F.col("member"), F.col("ts")).otherwise(F.col("before.ts"))
    per_second_df = bursts.groupBy(*keys, "burst", second.alias("second")).agg(
        F.count_if("member").alias("members"),
        F.min(F.when(F.col("member"), F.col("seq"))).alias("seq"),
        F.min(F.when(~F.col("member"), F.col("ts"))).alias("stopped_at"),
    )
    episodes = _with_episode_start(per_second_df, [*keys, "burst"], length).groupBy(
        *keys, "burst", "first_ts"
    )
    return episodes.agg(
        F.min_by("seq", "second").alias("first_seq"),
        F.max("second").alias("last_ts"),
        F.sum("members").alias("members"),
        (F.count_if(F.col("stopped_at") <= F.col("first_ts") + length) > 0).alias(
            "cancelled"
        ),
    ).drop("burst")


def _with_episode_start(
    per_second_df: DataFrame, burst_keys: Sequence[str], length: int
) -> DataFrame:
    """Add ``first_ts``, the episode start time, to each ``second`` of a burst.

    A burst has at most one row per second, but it can last for days, and each episode start depends on
    all earlier ones. Bursts are therefore split into blocks of a few hundred seconds. Each block builds a
    transition table (``exits``) that maps every possible start of the incoming episode to the start of the
    block's last episode. Chaining these tables gives each block its actual initial state (``entry``).
    """

    def advance_second(episode_start: Column, tick: Column) -> Column:
        return F.when(
            tick["second"] <= episode_start + length, episode_start
        ).otherwise(tick["second"])

    def advance_block(episode_start: Column, block: Column) -> Column:
        return F.get(
            block["exits"],
            F.greatest(episode_start - (block["start"] - length - 1), F.lit(0)).cast(
                "int"
            ),
        )

    value_cols = [
        name for name in per_second_df.columns if name not in (*burst_keys, "second")
    ]
    blocks = per_second_df.groupBy(
        F.struct(*burst_keys).alias("burst"),
        floor_to("second", _SECONDS_PER_BLOCK).alias("start"),
    )
    blocks = blocks.agg(
        F.sort_array(F.collect_list(F.struct("second", *value_cols))).alias("ticks")
    )

    # Most bursts fit in one block. Only chain the blocks where an episode can cross a block boundary.
    candidate_starts = F.sequence(F.col("start") - length - 1, F.col("start") - 1)
    exit_states = F.transform(
        candidate_starts,
        lambda entry_state: F.aggregate("ticks", entry_state, advance_second),
    )
    may_cross_end = (
        F.element_at("ticks", -1)["second"] + length
        >= F.col("start") + _SECONDS_PER_BLOCK
    )
    may_cross_start = F.element_at("ticks", 1)["second"] - length < F.col("start")
    chains = blocks.filter(may_cross_end | may_cross_start).groupBy("burst")
    chains = chains.agg(
        F.sort_array(
            F.collect_list(F.struct("start", exit_states.alias("exits")))
        ).alias("blocks")
    )

    # Fold long chains by superblock first to keep the arrays of intermediate states small.
    offsets = F.sequence(F.lit(1), F.size("blocks"), F.lit(_BLOCKS_PER_SUPERBLOCK))
    superblocks = chains.select(
        "burst",
        F.transform(
            offsets, lambda i: F.slice("blocks", i, _BLOCKS_PER_SUPERBLOCK)
        ).alias("items"),
    )
    superblocks = _explode_with_state(
        superblocks.withColumn("entry", F.lit(None).cast("bigint")),
        lambda acc, x: F.aggregate(x, acc, advance_block),
    )
    entry_states = _explode_with_state(superblocks, advance_block).select(
        F.struct("burst", "items.start").alias("block"), "entry"
    )

    blocks = blocks.join(
        entry_states, F.struct("burst", "start") == F.col("block"), "left"
    )
    ticks = _explode_with_state(
        blocks.select("burst", "entry", F.col("ticks").alias("items")), advance_second
    )
    return ticks.select(
        "burst.*",
        "items.*",
        advance_second(F.col("entry"), F.col("items")).alias("first_ts"),
    )


def _explode_with_state(
    df: DataFrame, transition: Callable[[Column, Column], Column]
) -> DataFrame:
    """Explode ``items``, advancing ``entry`` for each element by folding ``transition`` over the preceding ones."""

    def append_state(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(transition(F.element_at(states, -1), item)))

    entry_states = F.slice(
        F.aggregate("items", F.array("entry"), append_state), 1, F.size("items")
    )
    return df.withColumn("entry", entry_states).select(
        "burst", F.inline(F.arrays_zip("items", "entry"))
    )
