"""Column rules: each function takes and returns a ``Column`` built from Spark functions."""

from salesmart.functions.dates import (
    date_only, date_parts, format_iso_date, in_years, month_key, month_name, range_end_year,
    range_start_year, repair_dates,
)
from salesmart.functions.numbers import (
    null_out_of_range, parse_currency, parse_decimal, parse_double, parse_integer,
    parse_number_words, parse_percent, parse_quantity, zero_to_null,
)
from salesmart.functions.pricing import (
    band_discount, discounted_revenue, line_financials, normalize_rate, resolve_discount, unit_contribution,
)
from salesmart.functions.text import (
    blank_to_null, canonicalize_labels, capitalize_first, category_source, classify_by_keywords,
    keyword_rule_category, keyword_rule_category_or_default, lookup_by_category, map_aliases, normalize_dashes, normalize_return_status, normalize_true_false,
    normalize_yes_no, text_key, trim_spaces,
)

__all__ = [
    "blank_to_null", "band_discount", "date_parts", "line_financials", "lookup_by_category", "zero_to_null", "canonicalize_labels", "capitalize_first",
    "category_source", "classify_by_keywords", "date_only", "discounted_revenue",
    "format_iso_date", "in_years", "keyword_rule_category", "keyword_rule_category_or_default", "map_aliases", "month_key", "month_name",
    "normalize_dashes", "normalize_rate", "normalize_return_status", "normalize_true_false",
    "normalize_yes_no", "null_out_of_range", "parse_currency", "parse_decimal", "parse_double",
    "parse_integer", "parse_number_words", "parse_percent", "parse_quantity",
    "range_end_year", "range_start_year", "repair_dates", "resolve_discount", "text_key",
    "trim_spaces", "unit_contribution",
]
