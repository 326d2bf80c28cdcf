"""Repairs of the sales amount and unit price of an order line.

All three functions read the *raw* sales ``s``, quantity ``q`` and price ``p``
(column names) so they can be evaluated side by side in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.cleanse import ident


def _price_sql(s: str, q: str, p: str) -> str:
    s, q, p = ident(s), ident(q), ident(p)
    # Integer division truncated toward zero (SQL div); NULL for a zero quantity.
    return (f"CASE WHEN {p} IS NULL OR {p} <= 0 "
            f"THEN CAST({s} div nullif({q}, 0) AS INT) ELSE {p} END")


def repaired_sales(s: str, q: str, p: str) -> Column:
    """Sales amount by the compatible rule.

    ``q * |p|`` when the price is missing or not positive, or the amount
    differs from ``q * |p|`` (a comparison with NULL does not count as a
    difference); otherwise the unit price itself.  The fallback to the price
    is a known flaw of this rule, kept so results stay comparable with
    existing reports; see :func:`corrected_sales`.
    """
    s_, q_, p_ = ident(s), ident(q), ident(p)
    rebuilt = f"{q_} * abs({p_})"
    return F.expr(f"CASE WHEN {p_} IS NULL OR {p_} <= 0 OR {s_} <> {rebuilt} "
                  f"THEN {rebuilt} ELSE {p_} END")


def repaired_price(s: str, q: str, p: str) -> Column:
    """Unit price: sales over quantity truncated toward zero when the price is missing
    or not positive (NULL for a zero or NULL quantity); otherwise the price."""
    return F.expr(_price_sql(s, q, p))


def corrected_sales(s: str, q: str, p: str) -> Column:
    """Sales amount repaired to quantity times the repaired price.

    The first non-NULL of ``q * repaired_price``, the raw amount and ``q * |p|``.
    """
    return F.expr(f"coalesce({ident(q)} * ({_price_sql(s, q, p)}), {ident(s)}, "
                  f"{ident(q)} * abs({ident(p)}))")
