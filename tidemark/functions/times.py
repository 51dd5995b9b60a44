"""Parsing of the string-typed times and prices the stored tables carry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored news times: 'yyyy-MM-dd HH:mm:ss', read as UTC.
NEWS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NEWS_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Price tick times: ISO 'yyyy-MM-ddTHH:mm:ss' with an optional 1-6 digit fraction.
_TICK_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# A plain decimal price: optional sign, digits, optional fraction, no commas.
_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove white space (Unicode-aware) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def news_time(c: Column) -> Column:
    """Parse a stored 'yyyy-MM-dd HH:mm:ss' string as a UTC instant; NULL if unparsable."""
    return F.try_to_timestamp(c, F.lit(NEWS_TIME_FORMAT))


def tick_time(c: Column) -> Column:
    """Parse a price tick time; NULL unless it is exactly ISO with an optional fraction."""
    parsed = F.try_to_timestamp(F.replace(c, F.lit("T"), F.lit(" ")),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    return F.when(c.rlike(_TICK_TIME), parsed)


def tick_price(c: Column) -> Column:
    """Price text with surrounding spaces removed as a double; NULL unless a plain decimal."""
    s = strip(c)
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))


def iso_micros(ts: Column) -> Column:
    """Render an instant as 'yyyy-MM-ddTHH:mm:ss.ffffff', leaving out a zero fraction."""
    return F.when(F.date_format(ts, "SSSSSS") == "000000",
                  F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")) \
        .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
