"""Default parameters of the job runs over a folder of tables.

The tables cover 2026-03-07 to 2026-03-10 UTC, with late landings a few
hours after.  Runs happen every 12 hours; ``NOW`` is after the last landing.
"""

from __future__ import annotations

import datetime as dt

NOW = dt.datetime(2026, 3, 10, 12, 0, tzinfo=dt.timezone.utc)
CUTOFF = dt.datetime(2026, 3, 8, 12, 0, tzinfo=dt.timezone.utc)
RUN_TIMES = [dt.datetime(2026, 3, 7, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(hours=12 * i) for i in range(7)]
DAY = dt.date(2026, 3, 8)
OUTAGE_GAP_SECONDS = 900
RETENTION_DAYS = 1825
SERIES_PAGE_SIZE = 500
DAILY_PAGE_SIZE = 500
HOURLY_PAGE_SIZE = 200
