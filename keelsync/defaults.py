"""Default scheduling and campaign settings. Functions that use them accept overrides."""

from datetime import timedelta

# A job polls every 20 minutes, loads up to 10,000 rows and retries a task up to 12 times.
POLL_INTERVAL = timedelta(minutes=20)
BATCH_SIZE = 10_000
MAX_RETRIES = 12

# Clients are split into six groups, of which groups 1, 4 and 6 are contacted.
GROUP_COUNT = 6
CONTACT_GROUPS = (1, 4, 6)
