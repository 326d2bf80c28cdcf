"""Run parameters shared by the jobs.

The cleaning rules compare dates with "today" and stamp rows with a load time.
Jobs take both as arguments so that a rerun of the same inputs gives the same
rows; the defaults below are the pinned reporting date used for reproducible
runs.  Pass ``as_of=date.today()`` and ``load_ts=datetime.now()`` for a live load.
"""

from __future__ import annotations

import datetime as _dt

# Pinned business date ("today" for the cleaning rules and checks).
DEFAULT_AS_OF = _dt.date(2026, 1, 1)
# Pinned load timestamp stamped on every silver row of a run.
DEFAULT_LOAD_TS = _dt.datetime(2026, 1, 1, 0, 0, 0)
# Birth dates before this day are implausible.
MIN_BIRTH_DATE = _dt.date(1924, 1, 1)
# Value that stands for "unknown" after a code is decoded.
UNKNOWN = "n/a"
