"""Filter a job's input tables by radar site, date or scan time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date


def _to_utc_literal(moment: datetime) -> Column:
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Selection:
    """A folder of tables, filtered to the volumes that match all given conditions.

    ``start`` and ``end`` are inclusive, so setting both to the same time selects a single scan.
    Other volumes are excluded even for jobs that would otherwise use the previous or next scan.
    """

    folder: str
    sites: Sequence[str] = ()
    days: Sequence[date] = ()
    start: datetime | None = None
    end: datetime | None = None

    def conditions(self) -> dict[str, object]:
        """Return the active filters as a JSON-serializable dict, empty if none are set."""
        filters = {
            "sites": list(self.sites),
            "days": [day.isoformat() for day in self.days],
            "start": self.start and self.start.isoformat(),
            "end": self.end and self.end.isoformat(),
        }
        return {name: value for name, value in filters.items() if value}

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to the selected volumes. Tables without ``volume_time`` are returned unchanged.

        All predicates are pushed down to the Parquet scan, with partition pruning on
        ``volume_date``.
        """
        if "volume_time" not in df.columns:
            return df
        volume_time = col("volume_time")
        day = (
            col("volume_date") if "volume_date" in df.columns else to_date(volume_time)
        )
        if self.sites:
            df = df.filter(col("site_id").isin(*self.sites))
        if self.days:
            lower_bound = _to_utc_literal(datetime.combine(min(self.days), time.min))
            upper_bound = _to_utc_literal(datetime.combine(max(self.days), time.max))
            df = df.filter(
                day.isin(*self.days) & volume_time.between(lower_bound, upper_bound)
            )
        if self.start:
            start = _to_utc_literal(self.start)
            df = df.filter((day >= to_date(start)) & (volume_time >= start))
        if self.end:
            end = _to_utc_literal(self.end)
            df = df.filter((day <= to_date(end)) & (volume_time <= end))
        return df


# Input to the archive jobs: a folder path or a filtered selection of that folder.
TableSource = str | Selection


def as_selection(source: TableSource) -> Selection:
    """Convert a table source to a ``Selection``. A plain folder path gets no filters."""
    return source if isinstance(source, Selection) else Selection(source)
