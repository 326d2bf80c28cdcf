"""Text rules: trimming, code decoding and key normalisation.

Each rule takes a column name and returns one Column built from a single SQL
expression of Spark built-ins, so every rule can sit in one ``select`` (all
rules read raw inputs, never each other's outputs), stays inside whole-stage
code generation and costs one call to build however many branches it has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.params import UNKNOWN


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_spaces(c: str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.expr(f"trim({ident(c)})")


def norm_sql(c: str) -> str:
    """SQL for the trimmed, upper-cased code used for look-ups."""
    return f"upper(trim({ident(c)}))"


def norm(c: str) -> Column:
    return F.expr(norm_sql(c))


def decode_sql(c: str, mapping: dict[str, str], default: str = UNKNOWN) -> str:
    key = norm_sql(c)
    by_value: dict[str, list[str]] = {}
    for code, value in mapping.items():
        by_value.setdefault(value, []).append(code)
    branches = " ".join(
        f"WHEN {key} IN ({', '.join(text(x) for x in codes)}) THEN {text(value)}"
        for value, codes in by_value.items())
    return f"CASE {branches} ELSE {text(default)} END"


def decode(c: str, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Normalise a code, map it through ``mapping``; anything else (or NULL) is ``default``.

    Several codes may map to one value; the mapping is applied as one CASE.
    """
    return F.expr(decode_sql(c, mapping, default))


# CRM marital-status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes (single letters only; the full words are not decoded here).
GENDER_CODES = {"M": "Male", "F": "Female"}
# ERP gender values: letters and full words.
GENDER_SYNONYMS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# CRM product-line codes.
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP country codes that are spelled out; other values pass through trimmed.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def marital_status(c: str) -> Column:
    return decode(c, MARITAL_STATUS)


def gender_code(c: str) -> Column:
    return decode(c, GENDER_CODES)


def gender_synonym(c: str) -> Column:
    return decode(c, GENDER_SYNONYMS)


def product_line_name(c: str) -> Column:
    return decode(c, PRODUCT_LINES)


def country_name(c: str) -> Column:
    """Spell out known country codes; NULL or blank is unknown; others trimmed, case kept."""
    key = norm_sql(c)
    by_value: dict[str, list[str]] = {}
    for code, name in COUNTRY_CODES.items():
        by_value.setdefault(name, []).append(code)
    branches = " ".join(
        f"WHEN {key} IN ({', '.join(text(x) for x in codes)}) THEN {text(name)}"
        for name, codes in by_value.items())
    raw = ident(c)
    return F.expr(f"CASE {branches} WHEN {raw} IS NULL OR trim({raw}) = '' "
                  f"THEN {text(UNKNOWN)} ELSE trim({raw}) END")


def strip_prefix(c: str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, nothing trimmed first)."""
    raw = ident(c)
    return F.expr(f"CASE WHEN startswith({raw}, {text(prefix)}) "
                  f"THEN substring({raw}, {len(prefix) + 1}) ELSE {raw} END")


def remove_all(c: str, value: str) -> Column:
    """Remove every occurrence of ``value``."""
    return F.expr(f"replace({ident(c)}, {text(value)}, '')")


def category_id(raw_key: str) -> Column:
    """Category id of a raw product key: its first five characters, '-' as '_'."""
    return F.expr(f"translate(substring({ident(raw_key)}, 1, 5), '-', '_')")


def product_number(raw_key: str) -> Column:
    """Product number of a raw product key: from the seventh character on."""
    return F.expr(f"substring({ident(raw_key)}, 7)")


def has_outer_spaces(c: str) -> Column:
    """True when a value differs from itself with outer spaces removed (NULL gives NULL)."""
    return F.expr(f"{ident(c)} <> trim({ident(c)})")
