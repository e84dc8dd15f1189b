"""Date and local time expressions, all independent of the session time zone and locale."""

from collections.abc import Collection
from datetime import date

from flightloom.functions.expressions import is_in


def date_key(date_expr: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def day_of_week(date_expr: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({date_expr}) - 1)"


def is_weekend(date_expr: str) -> str:
    """Check whether a date is a Saturday or a Sunday."""
    return f"({day_of_week(date_expr)} IN (0, 6))"


def month_label(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substring_index(string({date_expr}), '-', 2)"


def is_in_dates(date_expr: str, dates: Collection[date]) -> str:
    """Check whether a date is in `dates`."""
    return is_in(date_expr, sorted(dates)) if dates else "false"


def calendar_fields(date_expr: str) -> dict[str, str]:
    """Return the date dimension's expressions by column name, using English day and month names and ISO weeks."""
    return {
        "date_key": date_key(date_expr),
        "date_day": date_expr,
        "year": f"year({date_expr})",
        "quarter": f"quarter({date_expr})",
        "month": f"month({date_expr})",
        "month_name": f"date_format({date_expr}, 'MMMM')",
        "day_of_month": f"day({date_expr})",
        "day_of_week": day_of_week(date_expr),
        "day_name": f"date_format({date_expr}, 'EEEE')",
        "is_weekend": is_weekend(date_expr),
        "week_of_year": f"weekofyear({date_expr})",
    }


def parse_date_strict(text: str) -> str:
    """Parse a yyyy-MM-dd string, returning null for any other format or an invalid date."""
    return rf"if({text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS date), NULL)"


def minutes_after_midnight(hhmm: str) -> str:
    """Convert a numeric HHMM time to minutes after midnight: 730 becomes 450 and 2400 becomes 1440."""
    return f"int({hhmm} div 100 * 60 + {hhmm} % 100)"


def local_timestamp(date_expr: str, minutes: str) -> str:
    """Add `minutes` to midnight on the given date, with no time zone or daylight saving adjustment."""
    return f"timestampadd(MINUTE, {minutes}, CAST({date_expr} AS timestamp_ntz))"
