"""Delivered CSV files held as raw lines (one row per line of a file).

A delivery table has ``file_name``, ``line_no`` (1-based, line 1 the
header), ``received_at`` and ``line``.  Each line is split by Spark's CSV
parser (``from_csv``) and typed with ``try_cast`` and ``try_to_date``, so
parsing runs in the executors like any projection.  A file is accepted or
rejected whole: the per-file decision is a combining aggregate over the
line-level checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import BRONZE_DDL, MAX_TEXT_LENGTH, schema

# Delivered file kinds: file-name suffix -> (kind, bronze table).
FILE_KINDS = {
    "cust_info.csv": ("customers", "crm_cust_info"),
    "sales_details.csv": ("sales", "crm_sales_details"),
}

_INTEGER = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Widest delivered layout: sales lines have nine fields.
_MAX_FIELDS = 9
_RAW_LAYOUT = ", ".join(f"f{i} STRING" for i in range(_MAX_FIELDS))
# CSV options: a bare empty field is NULL and a quoted empty field ("") the
# empty string (an unused NULL token keeps the two apart); spaces are kept.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"', "nullValue": "\u0000",
                "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def file_kind(file_name: Column) -> Column:
    expr = None
    for suffix, (kind, _) in FILE_KINDS.items():
        cond = file_name.endswith(suffix)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_CSV_OPTIONS_SQL = "map(" + ", ".join(
    f"{_sql_text(k)}, {_sql_text(v) if k != 'nullValue' else chr(39) + chr(92) + 'u0000' + chr(39)}"
    for k, v in _CSV_OPTIONS.items()) + ")"


def _typed_sql(kind: str, field: str, data_type: str, prefix: str) -> str:
    """SQL for one typed column: NULL unless the line is of ``kind`` and parses."""
    if data_type in ("bigint", "int"):
        parsed = f"CASE WHEN {field} RLIKE '{_INTEGER}' THEN try_cast({field} AS {data_type}) END"
    elif data_type == "date":
        parsed = (f"CASE WHEN {field} RLIKE '{_ISO_DATE}' "
                  f"THEN try_to_date({field}, 'yyyy-MM-dd') END")
    else:
        parsed = field
    return f"CASE WHEN kind = '{kind}' THEN {parsed} END"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split and type every data line; add the line's failure reason.

    Output: ``file_name, line_no, received_at, line, kind, reason`` followed by
    the typed columns of both kinds, prefixed ``c_`` (customers) and ``s_``
    (sales).  ``reason`` is NULL for a line that passes, otherwise the first
    failing check: ``field_count``, ``bad_value`` or ``too_long``.

    Fields are split by ``from_csv`` (quoted fields may hold commas and
    doubled quotes); the field count is the number of commas outside quotes
    plus one, and a line with an unbalanced quote counts as a wrong field
    count.  The three projections (split, type, check) are written as SQL
    expressions so the plan is built in a few calls however many columns the
    layouts have.
    """
    kind_sql = "CASE " + " ".join(
        f"WHEN endswith(file_name, '{suffix}') THEN '{kind}'"
        for suffix, (kind, _) in FILE_KINDS.items()) + " END"
    base = lines.where("line_no > 1").selectExpr(
        "file_name", "line_no", "received_at", "line", f"{kind_sql} AS kind",
        "regexp_replace(line, '\\r$', '') AS _text")
    split = base.selectExpr(
        "file_name", "line_no", "received_at", "line", "kind",
        f"from_csv(_text, '{_RAW_LAYOUT}', {_CSV_OPTIONS_SQL}) AS _f",
        "CASE WHEN (length(_text) - length(replace(_text, '\"', ''))) % 2 = 0 "
        "THEN length(regexp_replace(_text, '\"[^\"]*\"', '')) "
        "- length(replace(regexp_replace(_text, '\"[^\"]*\"', ''), ',', '')) + 1 "
        "ELSE -1 END AS _n")
    layouts = [("c_", "customers", schema(BRONZE_DDL["crm_cust_info"])),
               ("s_", "sales", schema(BRONZE_DDL["crm_sales_details"]))]
    typed_cols, reasons, out = [], [], []
    for prefix, kind, st in layouts:
        bad, too_long = [], []
        for i, f in enumerate(st.fields):
            t = f.dataType.simpleString()
            typed_cols.append(f"{_typed_sql(kind, f'_f.f{i}', t, prefix)} AS {prefix}{f.name}")
            out.append(prefix + f.name)
            if t == "string":
                too_long.append(f"coalesce(length(_f.f{i}), 0) > {MAX_TEXT_LENGTH}")
            else:
                bad.append(f"(_f.f{i} IS NOT NULL AND {prefix}{f.name} IS NULL)")
        reasons.append(
            f"WHEN kind = '{kind}' THEN CASE WHEN _n <> {len(st.fields)} THEN 'field_count' "
            f"WHEN {' OR '.join(bad) or 'false'} THEN 'bad_value' "
            f"WHEN {' OR '.join(too_long) or 'false'} THEN 'too_long' END")
    typed = split.selectExpr("*", *typed_cols)
    return typed.selectExpr("file_name", "line_no", "received_at", "line", "kind",
                            "CASE " + " ".join(reasons) + " END AS reason", *out)


def file_decisions(parsed: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    """One row per file: kind, status ('loaded' or 'rejected'), data_rows, loaded_rows.

    ``all_lines`` (the raw lines, header included) lets files that hold only a
    header still get a row.
    """
    per = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("_failing"),
        F.max("received_at").alias("received_at"))
    if all_lines is not None:
        files = all_lines.groupBy("file_name").agg(F.max("received_at").alias("_rcv"))
        per = (files.join(per.drop("received_at"), "file_name", "left")
               .select("file_name", F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
                       F.coalesce("_failing", F.lit(0)).alias("_failing"),
                       F.col("_rcv").alias("received_at")))
    status = F.when(F.col("_failing") > 0, F.lit("rejected")).otherwise(F.lit("loaded"))
    return per.select(
        "file_name", file_kind(F.col("file_name")).alias("kind"), status.alias("status"),
        F.col("data_rows").cast("bigint").alias("data_rows"),
        F.when(F.col("_failing") > 0, F.lit(0)).otherwise(F.col("data_rows")).cast("bigint")
        .alias("loaded_rows"),
        "received_at")


def typed_rows(parsed: DataFrame, kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed bronze columns of one kind's lines (plus ``keep`` columns)."""
    table = {k: t for k, t in FILE_KINDS.values()}[kind]
    prefix = "c_" if kind == "customers" else "s_"
    cols = [F.col(prefix + f.name).alias(f.name) for f in schema(BRONZE_DDL[table]).fields]
    return parsed.where(F.col("kind") == kind).select(*keep, *cols)


def header_fields(lines: DataFrame) -> DataFrame:
    """Per file, whether its header names the target table's columns in order
    (fields trimmed, compared case-insensitively)."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split(F.regexp_replace("line", "\r$", ""), ",", -1),
                    lambda x: F.lower(F.trim(x))).alias("_h"))
    expected = None
    for suffix, (_, table) in FILE_KINDS.items():
        names = F.array(*[F.lit(f.name.lower()) for f in schema(BRONZE_DDL[table]).fields])
        cond = F.col("file_name").endswith(suffix)
        expected = F.when(cond, names) if expected is None else expected.when(cond, names)
    return head.select("file_name", F.coalesce(F.col("_h") == expected, F.lit(False))
                       .alias("header_matches"))
