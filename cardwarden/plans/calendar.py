"""Default dates for the predefined plans."""

from datetime import date, datetime

# The business date being processed, and the latest batch date of the files still in the landing folder.
BUSINESS_DATE = date(2024, 2, 26)
LANDING_BUSINESS_DATE = date(2024, 3, 2)

# For jobs that run twice, the first run processes the files that arrived before this date.
HANDOVER_DAY = date(2024, 3, 1)

# The date range of the stored terminal history, and the last month-end in that range.
HISTORY_FIRST_DAY = date(2023, 10, 1)
HISTORY_LAST_DAY = date(2024, 2, 16)
MONTH_END = datetime(2024, 1, 31, 23, 59, 59)

# The fraud model trains on transactions delivered before this date and scores the rest.
FIRST_SCORED_DAY = date(2024, 2, 12)
