"""Column -> Column rules: text cleansing, dates, exact arithmetic and segments."""

from strata.functions.dates import (
    month_label,
    null_after,
    parse_int_date,
    parse_iso_date,
    plausible_int_date,
    whole_months,
    whole_years,
)
from strata.functions.numbers import (
    floor_div,
    percent_text,
    repaired_price,
    repaired_sales,
    round_half_away_div,
)
from strata.functions.segments import (
    age_group,
    cost_range,
    customer_segment,
    product_segment,
    trend_label,
)
from strata.functions.text import (
    blank_to_null,
    decode,
    has_outer_spaces,
    normalized_code,
    product_category_id,
    product_number,
    remove_all,
    standardize_country,
    strip_line_breaks,
    strip_prefix_ci,
    trim_spaces,
)

__all__ = [
    "age_group",
    "blank_to_null",
    "cost_range",
    "customer_segment",
    "decode",
    "floor_div",
    "has_outer_spaces",
    "month_label",
    "normalized_code",
    "null_after",
    "parse_int_date",
    "parse_iso_date",
    "percent_text",
    "plausible_int_date",
    "product_category_id",
    "product_number",
    "product_segment",
    "remove_all",
    "repaired_price",
    "repaired_sales",
    "round_half_away_div",
    "standardize_country",
    "strip_line_breaks",
    "strip_prefix_ci",
    "trend_label",
    "trim_spaces",
    "whole_months",
    "whole_years",
]
