"""Mix sources to target weights by sampling each one in pseudorandom hash order until its budget is reached."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.prefix_sums import PrefixSums
from shoptide.operators.timeline import Timeline, running_total
from shoptide.session import truncate_lineage

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(f"{_WORD_CHARACTER}+")
    ).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and null last."""
    sources = truncate_lineage(
        docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    )
    ranked = (
        Timeline(sources, [], ["unnamed", "source"])
        .scan(rank=running_total(F.lit(1)))
        .rows
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


@dataclass(frozen=True)
class Mixture:
    """A data mixture ``share`` times the size of its input, allocated across sources by ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source, and sources without a
    positive weight contribute nothing. Each source is capped at ``most_epochs`` epochs. Any shortfall is redistributed
    to the other sources by weight; if all are exhausted, the mixture is smaller than requested.

    The order within a source depends only on ``seed`` and ``doc_id``, so results are deterministic under any
    partitioning. Duplicate rows and rows with a null id each count as a document. Null and empty texts have size 0 and
    are never sampled. A text longer than its source's budget is truncated like any other. Empty input produces an empty
    mixture. Other columns, regardless of name, are omitted from the plan and preserved in the mixture.
    """

    weights: DataFrame
    share: float = 1.0
    most_epochs: int = 3
    seed: int = 0

    def plan(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return one row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

        ``size`` defaults to the word count, but can be another measure such as a column of token counts. For each
        source, ``taken`` sums to exactly the rounded ``target``, so one of its documents may be partially sampled.
        """
        size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
        keyed_docs = truncate_lineage(self._keyed(docs, size))
        return self._cut(keyed_docs).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame, exact: bool = False) -> DataFrame:
        """Build the mixture by word count, emitting each row of ``docs`` once for each time it is sampled.

        The document that crosses a budget is kept in full if at least half of it fits. If ``exact`` is set, its text
        is instead truncated after the last word that fits.
        """
        allocations = self._cut(
            self._keyed(docs, word_count(), F.struct("*").alias("row"))
        )
        epoch_offsets = F.sequence(
            F.lit(0).cast("long"), F.col("taken") - 1, F.col("size")
        )
        copies = allocations.filter("taken > 0").withColumn(
            "spent", F.explode(epoch_offsets)
        )
        word_limit = F.least("size", F.col("taken") - F.col("spent"))
        if not exact:
            return copies.filter(2 * word_limit >= F.col("size")).select("row.*")
        segments = F.split("row.text", f"(?<={_WORD_CHARACTER})(?!{_WORD_CHARACTER})")
        text = F.when(
            word_limit < F.col("size"),
            F.array_join(F.slice(segments, 1, word_limit.cast("int")), ""),
        )
        return copies.select(
            F.col("row").withField("text", F.coalesce(text, "row.text")).alias("row")
        ).select("row.*")

    def _keyed(self, docs: DataFrame, size: Column, *extra_cols: Column) -> DataFrame:
        # Without a fallback, all rows with a null id would hash to the same key and skew a single task.
        fallback_key = F.when(
            F.isnull("doc_id"), F.col("text") if "text" in docs.columns else size
        )
        sort_hash = F.xxhash64(F.lit(self.seed), "doc_id", fallback_key)
        return docs.select(
            "doc_id", "source", size.alias("size"), sort_hash.alias("draw"), *extra_cols
        )

    def _cut(self, keyed_docs: DataFrame) -> DataFrame:
        keyed_docs = keyed_docs.withColumn("group", F.struct("source"))
        prefix_sums = PrefixSums(
            keyed_docs, ["group"], F.col("size"), ties=["doc_id", "size"]
        )
        df = prefix_sums.rows("before", facts=self._budgets(prefix_sums.totals()))
        last_epoch_size = F.greatest(
            F.least("size", F.col("remainder") - F.col("before")), F.lit(0)
        )
        return df.withColumn("taken", F.col("epochs") * F.col("size") + last_epoch_size)

    def _budgets(self, totals: DataFrame) -> DataFrame:
        """Compute each source's target, split into full epochs and a remainder for the final partial epoch."""
        # Sum as decimals so that the result doesn't depend on summation order.
        positive_weights = self.weights.filter("weight > 0").groupBy(
            F.struct("source").alias("group")
        )
        weights = positive_weights.agg(
            F.sum(F.col("weight").cast("decimal(38,18)")).alias("weight")
        )
        sources = truncate_lineage(
            totals.withColumnRenamed("total", "source_size").join(
                weights, "group", "left"
            )
        )

        size_cap = F.col("source_size") * self.most_epochs
        target = F.least(
            size_cap,
            F.coalesce("weight", F.lit(0)) * self._size_per_weight(sources, size_cap),
        )
        budgets = sources.withColumns(
            {"target": target, "budget": F.round(target).cast("long")}
        )
        epochs = F.expr("budget div greatest(source_size, 1)")
        remainder = F.col("budget") - epochs * F.col("source_size")
        return budgets.select(
            "group",
            "source_size",
            "target",
            epochs.alias("epochs"),
            remainder.alias("remainder"),
        )

    def _size_per_weight(self, sources: DataFrame, size_cap: Column) -> float:
        """Compute the size per unit of weight by water-filling: raise it until no more sources reach their cap."""
        unit_size, prev_num_capped = 0.0, -1
        while True:
            is_capped = size_cap <= F.col("weight") * unit_size
            total_size, num_capped, capped_size, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.count_if(is_capped),
                F.sum(F.when(is_capped, size_cap).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if num_capped <= prev_num_capped or not uncapped_weight:
                return unit_size
            unit_size = (self.share * total_size - capped_size) / float(uncapped_weight)
            prev_num_capped = num_capped
