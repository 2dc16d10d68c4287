"""Watermark-based finalization: write results once, when no event within the allowed lateness can change them."""

from pyspark.sql import Column, DataFrame

from shoptide.sinks.tables import Layout
from shoptide.streaming.job import Job
from shoptide.streaming.state import EventTimeTracker, CarryoverState


class EventTimeHorizon:
    """Tracks a watermark ``max_lateness`` seconds behind a clock and carries pending rows over to the next batch.

    ``schema`` describes the pending rows. The next batch reads only these rows, so the cost per batch does not grow
    with the job's history.
    """

    def __init__(
        self, job: Job, clock: EventTimeTracker, max_lateness: int, schema: str
    ):
        self._clock = clock
        self._max_lateness = max_lateness
        self._pending = CarryoverState(job, Layout("pending", schema))

    def was_complete(self, event_time: Column, batch_id: int) -> Column:
        """Return whether the watermark had passed ``event_time`` before the batch."""
        return self._clock.is_past(event_time + self._max_lateness, batch_id)

    def is_complete(self, event_time: Column, batch_id: int) -> Column:
        """Return whether the watermark has passed ``event_time`` after the batch."""
        return self.was_complete(event_time, batch_id + 1)

    def completes(self, event_time: Column, batch_id: int) -> Column:
        """Return whether the watermark passes ``event_time`` during the batch."""
        return self.is_complete(event_time, batch_id) & ~self.was_complete(
            event_time, batch_id
        )

    def pending(self, batch_id: int) -> DataFrame:
        """Return the rows carried over from the previous batch."""
        return self._pending.take(batch_id)

    def hand_on(self, df: DataFrame, expires_at: Column, batch_id: int) -> None:
        """Save rows for the next batch, evicting those whose ``expires_at`` is behind the watermark."""
        self._pending.leave(
            df.filter(~self.is_complete(expires_at, batch_id)), batch_id
        )
