"""The reporting period and constants the plant reports use by default."""

from __future__ import annotations

import dataclasses
import datetime as dt

UTC = dt.timezone.utc

# Sizes of the time buckets the ordered scans work in (see operators.scan).
TELEMETRY_SCAN_MS = 10 * 60 * 1000          # telemetry: ten minutes of device time
OFFSET_SCAN_WIDTH = 1 << 20                 # delivery-log positions per bucket
PUNCH_SCAN_US = 86_400 * 1_000_000          # punches: one day of clock-in time
REQUEST_SCAN_WIDTH = 1 << 20                # request ids per bucket


@dataclasses.dataclass(frozen=True)
class ReportPeriod:
    """Bounds and rules of one reporting run.

    ``start`` to ``end`` is the whole reporting window and ``end`` is also the
    instant that closes intervals and punches still open ("now" of the report).
    ``occupancy_start`` opens the staff-occupancy window, ``snapshot_at`` is the
    instant of the latest-value snapshots.
    """

    start: dt.datetime
    end: dt.datetime
    occupancy_start: dt.datetime
    snapshot_at: dt.datetime
    zone: str = "America/New_York"
    bucket_minutes: int = 30
    max_punch_hours: int = 13
    shift_gap_hours: int = 4
    recent_intervals: int = 9
    recent_data_intervals: int = 20

    @property
    def as_of(self) -> dt.datetime:
        return self.end


# The four weeks the plant's tables cover: 2026-10-12 to 2026-11-09, UTC.
PLANT_PERIOD = ReportPeriod(
    start=dt.datetime(2026, 10, 12, tzinfo=UTC),
    end=dt.datetime(2026, 11, 9, tzinfo=UTC),
    occupancy_start=dt.datetime(2026, 10, 26, tzinfo=UTC),
    snapshot_at=dt.datetime(2026, 11, 1, 6, tzinfo=UTC),
)


def period_until(end: dt.datetime) -> ReportPeriod:
    """The four weeks up to ``end``; staff occupancy covers the last two of them."""
    return ReportPeriod(start=end - dt.timedelta(days=28), end=end,
                        occupancy_start=end - dt.timedelta(days=14), snapshot_at=end)
