"""Column expressions for the cleaning rules (all Spark built-ins)."""

from salesmart.functions.cleanse import (
    category_id, country_name, decode, gender_code, gender_synonym, has_outer_spaces,
    marital_status, norm, product_line_name, product_number, remove_all, strip_prefix,
    trim_spaces,
)
from salesmart.functions.dates import int_date, int_date_fails, month_start, years_between_whole
from salesmart.functions.money import corrected_sales, repaired_price, repaired_sales

__all__ = [
    "category_id", "corrected_sales", "country_name", "decode", "gender_code",
    "gender_synonym", "has_outer_spaces", "int_date", "int_date_fails", "marital_status",
    "month_start", "norm", "product_line_name", "product_number", "remove_all",
    "repaired_price", "repaired_sales", "strip_prefix", "trim_spaces",
    "years_between_whole",
]
