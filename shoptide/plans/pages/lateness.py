"""Watermarking and allowed lateness for access log records.

A record's watermark is the maximum event time seen before it, minus the watermark delay. For each of its
windows, a request is on time if the watermark is before the window end, counts as a correction during the
grace period that follows, and is dropped after that.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import MILLIS, MINUTE
from shoptide.operators.ranking import compute_ranking_history
from shoptide.operators.sliding import SlidingWindow
from shoptide.operators.timeline import with_high_watermark
from shoptide.plans.pages.analysis import HOT_PAGE_WINDOWS
from shoptide.session import truncate_lineage

WATERMARK_DELAY_SECONDS = 1
ALLOWED_LATENESS_SECONDS = MINUTE


@dataclass(frozen=True)
class LatenessPolicy:
    """Late-data policy for ``windows``: watermark delay (``disorder``) and allowed lateness (``grace``), in seconds."""

    windows: SlidingWindow = HOT_PAGE_WINDOWS
    disorder: int = WATERMARK_DELAY_SECONDS
    grace: int = ALLOWED_LATENESS_SECONDS

    def requests(self, logs: DataFrame) -> DataFrame:
        """Filter to page requests and derive each row's ``watermark`` from its ``high_water`` column."""
        return logs.filter("is_page").withColumn(
            "watermark", F.col("high_water") - self.disorder
        )

    def first_open_end(self, watermark: Column) -> Column:
        """Return the end of the oldest window whose grace period has not expired."""
        return self.windows.end_after(watermark - self.grace)

    def too_late(self, requests: DataFrame) -> DataFrame:
        """Return the requests that exceed the allowed lateness for all of their windows."""
        span_end = self.windows.end_after("ts") + self.windows.size
        return requests.filter(self.first_open_end(F.col("watermark")) >= span_end)

    def tallies(self, requests: DataFrame) -> DataFrame:
        """Aggregate requests into count spans per URL. Only requests late for some window keep their ``watermark``."""
        late_watermark = F.when(
            F.col("watermark") >= self.windows.end_after("ts"), F.col("watermark")
        )
        spans = self.windows.spans(
            requests.withColumn("watermark", late_watermark), ["url", "watermark"]
        )
        return self.still_open(spans, F.col("watermark"))

    def still_open(self, spans: DataFrame, watermark: Column) -> DataFrame:
        """Clip spans to exclude windows whose grace period has expired at ``watermark``."""
        clipped = spans.withColumn(
            "since", F.greatest("since", self.first_open_end(watermark))
        )
        return clipped.filter(F.col("since") < F.col("until"))

    def corrections(self, spans: DataFrame) -> DataFrame:
        """Return counts that increased during the grace period, as ``first_cnt`` (at window end) and ``final_cnt``."""
        counts = self.windows.totals(self._split(spans), ["url"], ["on_time", "cnt"])
        corrected = counts.filter(F.col("cnt") > F.col("on_time"))
        return corrected.selectExpr(
            "url", "window_end", "on_time AS first_cnt", "cnt AS final_cnt"
        )

    def revisions(self, spans: DataFrame, top_n: int) -> DataFrame:
        """Return each window's ranking at its end (``revision`` 0) and after each grace period second that changed it."""
        split_spans = self._split(spans).withColumn(
            "watermark", F.when(F.col("on_time") == 0, F.col("watermark"))
        )
        revision = F.coalesce(
            F.col("watermark") - F.floor(F.col("window_end") / MILLIS) + 1, F.lit(0)
        )
        # Prune pages whose final count ranks below the on-time counts of top_n others: they appear in no revision.
        candidates = self.windows.contenders(
            split_spans, "url", top_n, certain="on_time"
        )
        increments = self.windows.totals(candidates, ["url", "watermark"]).withColumn(
            "step", revision
        )
        history = compute_ranking_history(increments, "url", top_n)
        return history.select(
            "window_end", F.col("step").cast("int").alias("revision"), F.inline("after")
        )

    def _split(self, spans: DataFrame) -> DataFrame:
        """Split each span into the windows that had ended when it arrived and those for which it was ``on_time``."""
        split_point = F.least(
            "until", F.greatest("since", self.windows.end_after("watermark"))
        )
        late_span = F.struct(
            "since", split_point.alias("until"), F.lit(0).alias("on_time")
        )
        on_time_span = F.struct(
            split_point.alias("since"), "until", F.col("cnt").alias("on_time")
        )
        return spans.select(
            "url", "watermark", "cnt", F.inline(F.array(late_span, on_time_span))
        )


def find_count_corrections(
    logs: DataFrame, policy: LatenessPolicy = LatenessPolicy()
) -> DataFrame:
    """Replay stored access logs in arrival order and return the counts corrected by late records."""
    page_url = F.when(F.col("is_page"), F.col("url")).alias("url")
    watermarked_logs = with_high_watermark(
        truncate_lineage(logs.select("seq", "ts", "is_page", page_url))
    )
    return policy.corrections(policy.tallies(policy.requests(watermarked_logs)))
