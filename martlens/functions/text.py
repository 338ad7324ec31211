"""Text forms of money and the names of product categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the eight product categories, by ProductCategoryKey.
CATEGORY_NAMES = {
    1: "Audio Devices",
    2: "TV & Video",
    3: "Computers",
    4: "Cameras & Imaging",
    5: "Mobile Phones & Accessories",
    6: "Media & Entertainment Content",
    7: "Gaming",
    8: "Home Appliances",
}


def category_name(key: Column) -> Column:
    """Category name of a key; any other key reads ``Category <k>``."""
    lookup = F.create_map(*[x for k, v in CATEGORY_NAMES.items() for x in (F.lit(k).cast("long"), F.lit(v))])
    return F.coalesce(lookup[key], F.concat(F.lit("Category "), key.cast("string")))


def money_text(amount: Column) -> Column:
    """``$1,234.50``: two decimals with thousands separators."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def whole_dollar_text(amount: Column) -> Column:
    """``$1,500,000``: rounded to whole dollars, halves away from zero."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, 0), 0))


def short_money(amount: Column, dollar: bool = True, thousands: str = "k") -> Column:
    """Axis form: ``$1.5M`` from a million on, else thousands: ``$250.5k`` (or without ``$`` and with ``K``)."""
    number = lambda x: F.call_function("format_number", x, F.lit("0.######"))
    text = F.when(amount >= 1e6, F.concat(number(amount / 1e6), F.lit("M"))).otherwise(F.concat(number(amount / 1e3), F.lit(thousands)))
    return F.concat(F.lit("$" if dollar else ""), text)
