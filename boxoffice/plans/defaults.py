"""Default run parameters of the ready-made jobs."""

import datetime as dt

#: Reporting time used in place of "now" by the ready-made jobs.
AS_OF = dt.datetime(2025, 12, 28, 12, 0, 0)
AS_OF_DATE = AS_OF.date()
#: Time of the first scheduled change capture.
FIRST_CAPTURE = dt.datetime(2025, 1, 1)
#: Version stamped on rows loaded by a run.
RUN_VERSION = 1
#: Look-back of an incremental order load, in hours.
LOOKBACK_HOURS = 72
#: Days of run history read by the run statistics.
RUN_HISTORY_DAYS = 30
#: Date range of the full mart rebuilds and plan checks.
RANGE_START = dt.date(2025, 1, 1)
RANGE_END = dt.date(2025, 12, 31)
#: Page of the detail listing.
PAGE_LIMIT, PAGE_OFFSET = 50, 10
#: Named period of the period filter.
PERIOD = "last_30_days"
