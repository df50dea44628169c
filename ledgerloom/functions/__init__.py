"""Column expressions shared by the report jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs in Python.
"""

from ledgerloom.functions.calendar import (
    hour_start, instant_to_wall, iso_week, iso_year, month_start, utc_date, utc_hour, wall_to_instant,
    week_start, weekday_iso,
)
from ledgerloom.functions.money import dec, dec_sum, exact_double_sum, ratio
from ledgerloom.functions.text import (
    KNOWN_EVENT_NAMES, card_digits, clean_email, event_name, parse_local_number,
    payment_method, phone_key, squeeze_spaces,
)

__all__ = [
    "hour_start", "instant_to_wall", "iso_week", "iso_year", "month_start", "utc_date", "utc_hour",
    "wall_to_instant", "week_start", "weekday_iso",
    "dec", "dec_sum", "exact_double_sum", "ratio",
    "KNOWN_EVENT_NAMES", "card_digits", "clean_email", "event_name",
    "parse_local_number", "payment_method", "phone_key", "squeeze_spaces",
]
