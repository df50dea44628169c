"""Clean-up of text typed or exported by people and devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event names the web and app feed is expected to send.
KNOWN_EVENT_NAMES = [
    "page_view", "search", "product_view", "add_to_cart",
    "checkout", "purchase", "login", "error",
]

# Characters removed from localised numbers: space, no-break space and
# narrow no-break space (thousand separators).
NUMBER_BLANKS = "[ \u00a0\u202f]"
CURRENCY_SUFFIX = "\u20bd$"  # a trailing rouble sign


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_email(c) -> Column:
    """Trimmed, lower-cased e-mail; empty becomes null."""
    e = F.lower(F.trim(_c(c)))
    return F.when(e != "", e)


def _digits(c) -> Column:
    return F.regexp_replace(_c(c), "[^0-9]", "")


def card_digits(c) -> Column:
    """Card number as digits only; null when nothing is left."""
    d = _digits(c)
    return F.when(d != "", d)


def phone_key(c) -> Column:
    """Russian phone as 11 digits starting with 7, else null.

    ``8 000 123 45 67``, ``+7 (000) 123-45-67`` and ``0001234567`` all give
    ``70001234567``.
    """
    d = _digits(c)
    n = F.length(d)
    return (F.when((n == 11) & d.startswith("8"), F.concat(F.lit("7"), F.substring(d, 2, 10)))
            .when(n == 11, d)
            .when(n == 10, F.concat(F.lit("7"), d)))


def squeeze_spaces(c) -> Column:
    """Trim and turn runs of white space into one blank, keeping case."""
    return F.trim(F.regexp_replace(_c(c), "\\s+", " "))


def event_name(c) -> Column:
    """Unify spellings such as ``PageView``, ``ADD_TO_CART`` or ``search ``.

    The name is trimmed and lower-cased; if it equals a known name once
    underscores are ignored it takes that name, else it stays as it is.
    """
    low = F.lower(F.trim(_c(c)))
    bare = F.regexp_replace(low, "_", "")
    out = low
    for name in reversed(KNOWN_EVENT_NAMES):
        out = F.when(bare == name.replace("_", ""), F.lit(name)).otherwise(out)
    return out


def payment_method(c) -> Column:
    """Trimmed, lower-cased payment method; null or empty becomes ``unknown``."""
    p = F.lower(F.trim(_c(c)))
    return F.when(p.isNull() | (p == ""), F.lit("unknown")).otherwise(p)


def number_text(c) -> Column:
    """Localised number text reduced to a plain decimal literal."""
    s = F.regexp_replace(_c(c), NUMBER_BLANKS, "")
    s = F.regexp_replace(s, CURRENCY_SUFFIX, "")
    return F.regexp_replace(s, ",", ".")


def parse_local_number(c, precision: int = 18, scale: int = 2) -> tuple[Column, Column]:
    """Parse ``1 234 567,50``, ``1234567.5`` or ``2 195 396 ₽`` as a decimal.

    Returns ``(value, failed)``: ``value`` is null for empty text, blanks,
    ``-`` or unreadable text; ``failed`` is true only for unreadable text.
    """
    s = number_text(c)
    value = s.try_cast(f"decimal({precision},{scale})")
    empty = _c(c).isNull() | (s == "") | (s == "-")
    failed = ~empty & value.isNull()
    return F.when(~empty, value), failed
