"""Default run timestamps, used when the caller does not provide one.

Jobs never read the system clock, so runs are reproducible. All times are UTC.
"""

from datetime import datetime

# Load time of the current raw tables.
LOAD_TIME = datetime(2025, 1, 1)

# Time of the previous load. Comments updated since then form the latest batch.
PREVIOUS_LOAD_TIME = datetime(2024, 12, 25)

# Crawl time of the API pages that have landed but are not yet loaded.
CRAWL_TIME = datetime(2025, 1, 2)
