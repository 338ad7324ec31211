"""Column expressions shared by the reports and jobs (all JVM-side, codegen'd)."""

from martlens.functions.dates import (
    SALE_TIME_FORMATS,
    in_range,
    quarter_label,
    sale_day,
    sale_time,
    strict_day,
    to_bound,
    year_range,
)
from martlens.functions.text import category_name, money_text, short_money, whole_dollar_text

__all__ = [
    "SALE_TIME_FORMATS", "in_range", "quarter_label", "sale_day", "sale_time", "strict_day",
    "to_bound", "year_range", "category_name", "money_text", "short_money", "whole_dollar_text",
]
