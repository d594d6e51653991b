"""Fixed as-of dates for the predefined queries. Jobs take them as arguments and never read the system clock."""

import datetime as dt

RUN_AT = dt.datetime(2025, 10, 2, 6, tzinfo=dt.timezone.utc)
RUN_DATE = RUN_AT.date()
YEAR_ENDS = (dt.date(2021, 12, 31), dt.date(2022, 12, 31), dt.date(2023, 12, 31))
