"""Parsing of the raw order-date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts the sales export uses: "3/7/2022 0:00" and "2022-03-07".
US_DATE_TIME = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$", "M/d/yyyy H:mm")
ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")


def parse_order_date(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; junk, impossible dates and null give null.

    The text is matched against each layout before parsing, so a value is
    only read with the layout it is written in; parsing is done under the
    session time zone (UTC) and the result is cast to a zone-less timestamp.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for pattern, fmt in (US_DATE_TIME, ISO_DATE):
        parsed = F.try_to_timestamp(c, F.lit(fmt))
        expr = F.when(c.rlike(pattern), parsed) if expr is None else expr.when(c.rlike(pattern), parsed)
    return expr.cast("timestamp_ntz")
