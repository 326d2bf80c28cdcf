"""Finding keys: column sets that identify rows, and ids that differ by a typing error."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import deal_by
from salesmart.schemas import SOURCE_TABLES
from salesmart.sources import read_source

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


# Near-equal ids -------------------------------------------------------------------------

def plain_id(value: Column) -> Column:
    """Letters and digits only, a-z in upper case."""
    return F.regexp_replace(F.translate(value, _LETTERS, _LETTERS.upper()), "[^A-Z0-9]", "")


def _shortened(ids: DataFrame, name: str) -> DataFrame:
    """Every id under itself and under each text that leaves out one of its characters."""
    value = F.col(name)
    places = F.sequence(F.lit(1), F.char_length(value))
    rest = F.transform(F.when(F.char_length(value) > 0, places),
                       lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.char_length(value))))
    return ids.select(name, F.explode(F.array_distinct(F.concat(F.array(value), F.coalesce(rest, F.array())))).alias("part"))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of the ids in two one-column tables that one inserted, deleted or replaced character sets apart.

    Such ids share a text once at most one character is left out of each. Only ids that share
    one are compared, so the work grows with the number of ids and not with its square.
    An id has more than ten shortened texts, which size estimates leave out; the join is
    therefore a merge join, not a broadcast of one side.
    """
    (one,), (other,) = left.columns, right.columns
    near = (_shortened(left.distinct(), one).hint("merge").join(_shortened(right.distinct(), other), "part")
            .select(one, other).distinct())
    return near.where(F.levenshtein(one, other) == 1)


def erp_id_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer numbers that unknown ERP ids probably stand for, with the rows that hold the id."""
    numbers = read_source(spark, source_dir, "crm_cust_info").select(plain_id(F.col("cst_key")).alias("customer_number")).distinct()
    erp = [read_source(spark, source_dir, table).select(
        F.lit(table).alias("table_name"), F.regexp_replace(plain_id(F.col("cid")), "^NAS", "").alias("erp_id"))
        for table in ("erp_cust_az12", "erp_loc_a101")]
    unknown = (erp[0].unionByName(erp[1]).groupBy("table_name", "erp_id").agg(F.count("*").alias("row_count"))
               .join(numbers.hint("merge"), F.col("erp_id") == F.col("customer_number"), "left_anti"))
    return (unknown.join(one_edit_apart(unknown.select("erp_id"), numbers).hint("merge"), "erp_id")
            .select("table_name", "erp_id", "customer_number", "row_count"))


# Identifying columns --------------------------------------------------------------------

# Rows in which pairs that agree in many columns are looked for before the whole table is read.
_FIRST_ROWS = 1_000_000
# Pairs of rows fetched for each column set that does not identify the rows.
_PAIRS = 50


def _hash(columns: Sequence[str], seed: int) -> Column:
    """64-bit hash of several values; NULL differs from every value."""
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def _agreements(rows: DataFrame, total: int, sets: Sequence[tuple[str, ...]]) -> set[frozenset[str]]:
    """Column sets in which two different rows agree, at least one for each of ``sets`` that is not a key.

    Every row is compared, by 128-bit hashes of its values in each set. Of the pairs found
    some are fetched, as two rows often agree in more columns than were asked for.
    """
    names = rows.columns
    each = rows.select(*names, _hash(names, 3).alias("_row"), F.explode(F.array(*map(F.lit, range(len(sets))))).alias("_set"))
    asked = each.select("_set", "_row", *[F.when(F.col("_set").isin([n for n, s in enumerate(sets) if c in s]), F.col(c)).alias(c)
                                          for c in names])
    hashed = asked.select(F.col("_set").alias("n"), F.col("_row").alias("row"), _hash(names, 1).alias("a"), _hash(names, 2).alias("b"))
    dealt = deal_by(hashed, ["n", "a", "b"], total * len(sets))
    pairs = (dealt.groupBy("n", "a", "b").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
             .groupBy("n", F.pmod("low", F.lit(_PAIRS))).agg(F.min("low").alias("low"), F.min_by("high", "low").alias("high"))
             .select("n", "low", "high").collect())
    if not pairs:
        return set()
    wanted = {h for pair in pairs for h in (pair.low, pair.high)}
    fetched = {r["_row"]: r for r in rows.withColumn("_row", _hash(names, 3)).where(F.col("_row").isin(wanted))
               .dropDuplicates(["_row"]).collect()}
    shared = {frozenset(c for c in names if fetched[p.low][c] == fetched[p.high][c]) for p in pairs}
    return shared | {frozenset(sets[p.n]) for p in pairs}


def _smallest_open(names: Sequence[str], agreed: set[frozenset[str]]) -> list[tuple[str, ...]]:
    """The smallest column sets that lie in none of the sets in which rows agree."""
    found: list[tuple[str, ...]] = []
    widest = [a for a in agreed if not any(a < b for b in agreed)]
    for size in range(1, len(names) + 1):
        found += [c for c in combinations(names, size)
                  if not any(a.issuperset(c) for a in widest) and not any(set(key) <= set(c) for key in found)]
    return found


def minimal_keys(rows: DataFrame) -> list[tuple[str, ...]]:
    """The smallest column sets that identify the distinct rows of a table; NULL equals NULL.

    Two different rows that agree in some columns rule out every set of these columns. Such
    pairs are first looked for among the rows that share a few values of some column; the sets
    that are left are then checked on all rows, until each one is a key.
    """
    names, total = rows.columns, rows.count()
    agreed: set[frozenset[str]] = set()

    def check(table: DataFrame, size: int, sets: list[tuple[str, ...]]) -> None:
        checked: set[tuple[str, ...]] = set()
        while sets:
            agreed.update(_agreements(table, size, sets))
            checked.update(sets)
            sets = [c for c in _smallest_open(names, agreed) if c not in checked]

    nth = total * len(names) // _FIRST_ROWS
    first = rows
    if nth > 1:
        first = rows.where(reduce(or_, [F.pmod(_hash([c], 4), F.lit(nth)) == 0 for c in names]))
    first = first.persist()
    check(first, first.count(), [c for c in combinations(names, len(names) - 1) if c] or [tuple(names)])
    first.unpersist()
    if nth > 1:
        check(rows, total, _smallest_open(names, agreed))
    return _smallest_open(names, agreed)


def source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The identifying column sets of every source table."""
    keys = [(table, ",".join(key), len(key)) for table in SOURCE_TABLES
            for key in minimal_keys(read_source(spark, source_dir, table))]
    return spark.createDataFrame(keys, "table_name STRING, key_columns STRING, column_count INT")
