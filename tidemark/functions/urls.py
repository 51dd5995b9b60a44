"""URL rules: which URLs can be fetched, and the source domain of a URL.

Both are plain column expressions (regular expressions evaluated in the JVM),
so they run inside whole-stage code generation over a whole column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scheme is an ASCII letter followed by letters, digits, '+', '-' or '.'.
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"
# The network location follows '//' (at the start, or right after "scheme:")
# and runs to the first '/', '?' or '#'.
_NETLOC_AFTER_SCHEME = rf"^{_SCHEME}://([^/?#]*)"
_NETLOC_ANYWHERE = rf"^(?:{_SCHEME}:)?//([^/?#]*)"


def _unbalanced_brackets(netloc: Column) -> Column:
    return netloc.contains("[") != netloc.contains("]")


def url_is_valid(url: Column) -> Column:
    """True when ``url`` has a scheme, ``://`` and a non-empty network location
    without an unmatched ``[`` or ``]``.  Any scheme passes; NULL gives NULL."""
    netloc = F.regexp_extract(url, _NETLOC_AFTER_SCHEME, 1)
    has_scheme = url.rlike(_NETLOC_AFTER_SCHEME)
    return has_scheme & (F.length(netloc) > 0) & ~_unbalanced_brackets(netloc)


def url_domain(url: Column) -> Column:
    """Network location with every ``www.`` removed, case, port and user info
    kept; ``''`` without a network location; ``'unknown'`` for an unmatched
    bracket (which a URL parser rejects)."""
    netloc = F.regexp_extract(url, _NETLOC_ANYWHERE, 1)
    return (F.when(url.isNull(), F.lit("unknown"))
            .when(_unbalanced_brackets(netloc), F.lit("unknown"))
            .otherwise(F.replace(netloc, F.lit("www."), F.lit(""))))
