"""Default parameters of the destination report and of the load jobs."""

from __future__ import annotations

import datetime as dt

# Report parameters, as configured for the original destination report.
DEFAULT_START_DATE = "2017-12-09"
DEFAULT_END_DATE = "2020-03-10"
DEFAULT_CARRIER = "KL"
DEFAULT_STATUS = "CONFIRMED"
DEFAULT_HOME_COUNTRY = "Netherlands"
CANCELLED_STATUS = "CANCELLED"

# Load time stamped on curated rows when a job is not given one.  A fixed value
# keeps reruns over the same input byte-for-byte identical.
DEFAULT_RUN_TIME = dt.datetime(2020, 3, 11, 0, 0, 0, tzinfo=dt.timezone.utc)

# Stands for travellers whose id is not known.
PLACEHOLDER_PASSENGER = "0000000000000000"
