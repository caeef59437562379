"""Default reporting dates, used by jobs when the caller does not specify any."""

from datetime import date, datetime

PERIOD_START = date(2023, 1, 1)
PERIOD_END = date(2023, 12, 31)
SNAPSHOT_DATE = date(2023, 11, 30)
TRAINING_END = date(2023, 9, 30)
RECENT_START = date(2023, 9, 1)

RUN_TIME = datetime(2024, 1, 20, 12)
DELIVERY_TIME = datetime(2024, 1, 6, 12)
FIRST_INDEX_BUILD = datetime(2023, 12, 1)
