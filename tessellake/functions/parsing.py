"""Column parsers for dirty text: timestamps, dates, numbers, prices, addresses.

All parsers are native Spark expressions (no Python per row) and never raise
under ANSI mode: a value that does not fit gives NULL.  Timestamps are built
as ``timestamp_ntz`` from the matched parts, so the result does not depend on
the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported layouts: anchored pattern, and where (year, month, day, hour, minute,
# second) sit among the pieces of the text split on - / space : T Z.  Seconds may
# carry a fraction; None means the layout has no seconds.
_SEPARATORS = r"[-/ :TZ]"
_LAYOUTS: dict[str, tuple[str, tuple[int | None, ...]]] = {
    "yyyy-MM-dd HH:mm:ss": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", (0, 1, 2, 3, 4, 5)),
    "yyyy-MM-dd HH:mm:ss[.f]": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z", (0, 1, 2, 3, 4, 5)),
    "dd/MM/yyyy HH:mm": (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z", (2, 1, 0, 3, 4, None)),
    "MM/dd/yyyy HH:mm:ss": (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z", (2, 0, 1, 3, 4, 5)),
    "yyyy-MM-dd'T'HH:mm:ss": (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", (0, 1, 2, 3, 4, 5)),
    "yyyy-MM-dd'T'HH:mm:ss[.f][Z]": (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z", (0, 1, 2, 3, 4, 5)),
}

_DATE_LAYOUTS: dict[str, tuple[str, tuple[int, int, int]]] = {
    "yyyy-MM-dd": (r"^\d{4}-\d{2}-\d{2}\z", (0, 1, 2)),
    "dd/MM/yyyy": (r"^\d{2}/\d{2}/\d{4}\z", (2, 1, 0)),
}


def _pieces(col: Column) -> Column:
    return F.split(col, _SEPARATORS)


def timestamp_layout(col: Column, layout: str, pieces: Column | None = None) -> Column:
    """``col`` parsed with one layout; NULL unless it fully matches a real instant."""
    pattern, pos = _LAYOUTS[layout]
    parts = pieces if pieces is not None else _pieces(col)
    y, mo, d, h, mi = (F.get(parts, p).cast("int") for p in pos[:5])
    # nine characters hold the seconds and six fraction digits; finer ones are cut off
    sec = F.substring(F.get(parts, pos[5]), 1, 9).cast("decimal(16,6)") if pos[5] is not None else F.lit(0).cast("decimal(16,6)")
    return F.when(col.rlike(pattern), F.try_make_timestamp_ntz(y, mo, d, h, mi, sec))


def parse_timestamp(col: Column | str, layouts: list[str]) -> Column:
    """First layout that fully matches wins; NULL when none does."""
    col = F.col(col) if isinstance(col, str) else col
    parts = _pieces(col)
    return F.coalesce(*[timestamp_layout(col, lay, parts) for lay in layouts])


def matched_layout(col: Column | str, layouts: list[str]) -> Column:
    """Name of the first layout the text matches (regardless of validity)."""
    col = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("string")
    for lay in reversed(layouts):
        expr = F.when(col.rlike(_LAYOUTS[lay][0]), F.lit(lay)).otherwise(expr)
    return expr


def parse_date(col: Column | str, layouts: list[str]) -> Column:
    """Calendar date from the first fully matching layout; impossible dates are NULL."""
    col = F.col(col) if isinstance(col, str) else col
    parts = _pieces(col)
    outs = []
    for lay in layouts:
        pattern, (yi, mi, di) = _DATE_LAYOUTS[lay]
        built = F.try_make_timestamp_ntz(
            F.get(parts, yi).cast("int"), F.get(parts, mi).cast("int"), F.get(parts, di).cast("int"),
            F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
        outs.append(F.when(col.rlike(pattern), F.to_date(built)))
    return F.coalesce(*outs)


DECIMAL_TEXT = r"^-?\d+(\.\d+)?\z"


def parse_decimal_comma(col: Column | str) -> Column:
    """Number written with either a dot or a comma as decimal mark; other text is NULL."""
    col = F.col(col) if isinstance(col, str) else col
    dotted = F.regexp_replace(col, ",", ".")
    return F.when(dotted.rlike(DECIMAL_TEXT), dotted.try_cast("double"))


def parse_price(col: Column | str) -> Column:
    """Amount shown in a scraped price text.

    Only digits, commas and dots are kept.  A trailing comma followed by exactly
    two digits is the decimal mark when no dot is present; every other comma is
    a thousands mark.  Text without any digit is a price of 0.0; NULL stays NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    kept = F.regexp_replace(col, r"[^0-9,.]", "")
    comma_decimal = kept.rlike(r",\d{2}$") & ~kept.contains(".")
    normalised = F.when(comma_decimal, F.regexp_replace(F.regexp_replace(kept, r",(\d{2})$", ".$1"), ",", "")) \
        .otherwise(F.regexp_replace(kept, ",", ""))
    return (F.when(col.isNull(), F.lit(None).cast("double"))
            .when(~kept.rlike(r"\d"), F.lit(0.0))
            .otherwise(normalised.try_cast("double")))


def price_currency(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return (F.when(col.contains("€") | col.contains("EUR"), F.lit("EUR"))
            .when(col.contains("£"), F.lit("GBP")))


IPV4 = r"^((25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)\z"


def is_ipv4(col: Column | str) -> Column:
    """Four dot-separated decimal numbers 0..255 (up to three digits each); NULL is False."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.rlike(IPV4), F.lit(False))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor), as int."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The full hour of a zone-free timestamp, whatever the session's time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def instant(value: datetime | None) -> Column:
    """A zone-free timestamp literal; a plain literal would go through the session's time zone."""
    return F.lit(value.isoformat(sep=" ") if value else None).cast("timestamp_ntz")


def percent(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` in percent, rounded half-up to two decimals in whole numbers; NULL of nothing."""
    part, whole = part.cast("bigint"), whole.cast("bigint")
    hundredths = F.call_function("div", part * 20_000 + whole, F.nullif(whole * 2, F.lit(0).cast("bigint")))
    return hundredths / F.lit(100.0)
