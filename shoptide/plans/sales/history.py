"""User history as a type 2 slowly changing dimension (SCD), with validity ranges based on the change ``seq``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.frames import union_all
from shoptide.operators.ranking import first_per_group
from shoptide.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_total,
)
from shoptide.session import cached
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import USER_RECORDS
from shoptide.sources.readers import Source
from shoptide.streaming.job import FeedInput, Job

_VERSION_SCHEMA = "id string, version int, user_name string, city string, from_seq bigint, to_seq bigint"
HISTORY = Layout("history", _VERSION_SCHEMA, key=("id", "version"))
LATEST_VERSIONS = Layout("last_versions", _VERSION_SCHEMA, key=("id",))


def user_history_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain user versions in ``history``, each valid for ``[from_seq, to_seq)``, with a null ``to_seq`` if current.

    A change matching the current name and city creates no new version. Version numbering continues across deletes.
    Malformed messages and records without an id go to ``quarantine``.
    """
    with Job(spark, "user_history", output, checkpoint, every) as job:
        history = job.table(HISTORY)
        latest_versions = job.state(LATEST_VERSIONS)

        def upsert_versions(records: DataFrame, batch_id: int) -> None:
            with cached(
                _steps(records, latest_versions.around(records, batch_id, ["id"]))
            ) as user_states:
                history.upsert(_get_changed_versions(user_states), batch_id)
            latest_versions.write(
                first_per_group(history.batch(batch_id), ["id"], [F.desc("version")]),
                batch_id,
            )

        job.each_batch(
            upsert_versions,
            FeedInput(USER_RECORDS, source, ["id"], kind="lines"),
            in_order=True,
        )
    return history.read()


def users_as_of(spark: SparkSession, output: str, seq: int) -> DataFrame:
    """Return a snapshot of users as of change message ``seq`` (inclusive), from the ``user-history`` output."""
    history = Table.open(spark, f"{output}/{HISTORY.name}").read()
    is_valid = (F.col("from_seq") <= seq) & (
        F.isnull("to_seq") | (F.col("to_seq") > seq)
    )
    return history.filter(is_valid).select("id", "version", "user_name", "city")


def _steps(records: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return each id's ``values`` (null if deleted) at each new message and at its stored version's start and end."""
    changes = records.filter(F.col("change_type").isin("INSERT", "UPDATE", "DELETE"))
    changes = first_per_group(changes, ["id", "seq"], [F.desc("place")])
    attributes = F.struct("user_name", "city")
    return union_all(
        [
            changes.select(
                "id",
                "seq",
                F.when(F.col("change_type") != "DELETE", attributes).alias("values"),
            ),
            stored_versions.select(
                "id",
                F.col("from_seq").alias("seq"),
                attributes.alias("values"),
                "version",
                "to_seq",
            ),
            stored_versions.filter("to_seq IS NOT NULL").select(
                "id", F.col("to_seq").alias("seq")
            ),
        ]
    )


def _get_changed_versions(user_states: DataFrame) -> DataFrame:
    has_changed = ~F.col("values").eqNullSafe(F.col("step_before.values"))
    starts_version = has_changed & F.isnotnull("values")
    versioned = (
        Timeline(user_states, ["id"], ["seq"])
        .scan(step_before=previous_non_null(F.struct("values")))
        .scan(
            number=running_total(F.coalesce("version", starts_version.cast("int"))),
            end=next_non_null(F.when(has_changed, F.col("seq"))),
        )
        .rows
    )
    changed_versions = versioned.filter(
        starts_version
        & (F.isnull("version") | ~F.col("end").eqNullSafe(F.col("to_seq")))
    )
    return changed_versions.selectExpr(
        "id", "number AS version", "`values`.*", "seq AS from_seq", "`end` AS to_seq"
    )
