"""SQL fragments (DuckDB dialect) shared by the expected-result SQL of the jobs."""

# Lenient sale time of a raw DateKey text: trimmed, in any accepted form, else NULL.
SALE_TIME = ("coalesce(try_strptime(trim({c}), '%Y-%m-%d'), "
             "try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S'), "
             "try_strptime(trim({c}), '%m/%d/%Y'))")


def sale_time(c: str = "DateKey") -> str:
    return SALE_TIME.format(c=c)


def in_range(c: str, start: str | None, end: str | None) -> str:
    """Inclusive range on a sale time expression, bounds at 00:00; TRUE when unbounded."""
    parts = []
    if start:
        parts.append(f"{c} >= TIMESTAMP '{start} 00:00:00'")
    if end:
        parts.append(f"{c} <= TIMESTAMP '{end} 00:00:00'")
    return " AND ".join(parts) if parts else "TRUE"


def quarter(c: str) -> str:
    return f"(CAST(year({c}) AS VARCHAR) || 'Q' || CAST(quarter({c}) AS VARCHAR))"
