"""Date SQL expressions. Months are indexed from January 1970, so month ranges are integer ranges."""


def month_of(date_expr: str) -> str:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return f"trunc(date({date_expr}), 'month')"


def month_number_of(date_expr: str) -> str:
    """Return a date's month index: the number of calendar months since January 1970."""
    return f"((year({date_expr}) - 1970) * 12 + month({date_expr}) - 1)"


def month_start_of(month_index: str) -> str:
    """Return the first day of the month with the given index."""
    return f"add_months(DATE '1970-01-01', {month_index})"


def completed_years(start: str, end: str) -> str:
    """Return the full years between two dates, counting an anniversary on ``end``; null if ``start`` is later."""
    before_anniversary = (
        f"(month({end}) * 100 + day({end}) < month({start}) * 100 + day({start}))"
    )
    return f"if({start} <= {end}, year({end}) - year({start}) - int({before_anniversary}), NULL)"
