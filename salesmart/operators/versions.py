"""Validity ranges of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def next_start_end(key: str, start: str, ties: Sequence[str] = ()) -> Column:
    """End date of a version: the next version's start (as a date) minus one day.

    Versions share ``key`` and are ordered by ``start`` ascending with NULLs
    last, then by ``ties``.  The last version, and one followed by a NULL
    start, stays open (NULL).  The key's versions are few, so the window's
    partitions stay small.
    """
    w = Window.partitionBy(key).orderBy(F.asc_nulls_last(start),
                                        *[F.asc_nulls_last(t) for t in ties])
    return F.date_sub(F.lead(F.col(start)).over(w).cast("date"), 1)
