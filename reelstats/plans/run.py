"""One run of a job: a single timestamp stamps every audit column it writes."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Run:
    """A job run. ``started_at`` is a UTC instant fixed when the run starts."""

    started_at: datetime = field(default_factory=_now)

    @property
    def ts(self) -> Column:
        """The run time as a timestamp literal."""
        return F.lit(self.started_at).cast("timestamp")
