"""Latest-record selection, duplicate detection and grouped counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(df: DataFrame, key: str, ts: str, ties: Sequence[str] = ()) -> DataFrame:
    """One whole row per non-NULL ``key``: the one with the latest ``ts``.

    A NULL ``ts`` ranks above every date (the newest record is the one not yet
    dated).  Rows tied on ``ts`` are broken by ``ties`` ascending with NULLs
    last, so the pick is reproducible.

    Built as a ``min_by`` aggregate rather than a window: the aggregate combines
    partially on the map side, so a key holding a large share of the rows never
    lands whole on one task.
    """
    kind = dict(df.dtypes)[ts]
    if kind == "date":
        age = f"-unix_date({_ident(ts)})"
    elif kind.startswith("timestamp"):
        age = f"-unix_micros(CAST({_ident(ts)} AS TIMESTAMP))"
    else:
        raise TypeError(f"{ts} must be a date or timestamp, not {kind}")
    # min() of this struct: undated rows first, then the latest date, then the
    # tie columns ascending with NULLs last.
    rank = ", ".join([f"{_ident(ts)} IS NOT NULL", age]
                     + [f"{_ident(t)} IS NULL, {_ident(t)}" for t in ties])
    row = ", ".join(_ident(c) for c in df.columns)
    picked = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.expr(f"min_by(struct({row}), struct({rank}))").alias("_row")))
    return picked.select("_row.*")


def flag_newest(df: DataFrame, key: str, ts: str, name: str = "newest") -> DataFrame:
    """Add ``name``: true when the row's ``ts`` equals its key's latest, NULL ranking highest.

    Tied rows are all flagged.  The latest value per key is a small aggregate
    joined back, so a hot key is combined map-side rather than sorted whole.
    """
    latest = (df.groupBy(key)
              .agg(F.max(F.col(ts).isNull()).alias("_has_null"), F.max(ts).alias("_max_ts")))
    latest = latest.withColumnRenamed(key, "_key")
    joined = df.join(latest, df[key].eqNullSafe(latest["_key"]), "left")
    newest = F.when(F.col("_has_null"), F.col(ts).isNull()).otherwise(
        F.coalesce(F.col(ts) == F.col("_max_ts"), F.lit(False)))
    return joined.select(*[df[c] for c in df.columns], newest.alias(name))


def group_count(df: DataFrame, keys: Sequence[str], having: Column | None = None,
                name: str = "row_count") -> DataFrame:
    """``COUNT(*)`` per group (NULL keys form one group), optionally filtered."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out.where(having) if having is not None else out


def repeated_keys(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Keys that occur more than once, and the NULL key if present, with row counts."""
    return group_count(df, [key], (F.col(name) > 1) | F.col(key).isNull(), name)


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Whole rows occurring more than once (NULL equal to NULL), with their counts.

    Grouping by every column would shuffle nearly every row, since most rows
    are unique.  Instead a 64-bit hash of each row is counted first (the
    shuffle carries hashes, not rows), only rows whose hash occurs more than
    once are kept, and those candidates are grouped exactly by all columns,
    so hash collisions cannot produce a wrong answer.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    hashed = df.withColumn("_h", row_hash)
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_h"))
    candidates = hashed.join(repeated, "_h", "left_semi").drop("_h")
    return group_count(candidates, df.columns, F.col(name) > 1, name)


def rank_in_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                  name: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` within each group."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def top_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    The ``row_number <= n`` filter lets the optimizer insert a partial group
    limit before the shuffle, so each task ships at most ``n`` rows per group.
    """
    return rank_in_group(df, partition, order, name).where(F.col(name) <= n)


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order a report by ``keys``; a leading ``-`` sorts that key descending.

    NULLs sort as the largest value: last when ascending, first when
    descending, so reports read the same as those of databases that treat
    NULL as largest.  The sort is a range-partitioned global sort.
    """
    order = [F.desc_nulls_first(k[1:]) if k.startswith("-") else F.asc_nulls_last(k)
             for k in keys]
    return df.orderBy(*order)
