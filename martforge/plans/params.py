"""Run parameters shared by the jobs.

The defaults describe the reporting run of 2025-01-01: history from 2023-01-01, loaded at
02:00 that morning.  Every job takes them as arguments, so nothing reads the wall clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunDates:
    as_of: dt.date = dt.date(2025, 1, 1)                      # reference date for ages and recency
    load_ts: dt.datetime = dt.datetime(2025, 1, 1, 2, 0, 0)   # stamp written on loaded rows
    start_date: dt.date = dt.date(2023, 1, 1)                 # first order date kept in the fact
    ds: dt.date = dt.date(2025, 1, 1)                         # run date naming exported folders


DEFAULT_RUN = RunDates()
