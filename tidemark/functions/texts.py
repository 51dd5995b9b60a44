"""Words of headlines and article texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, marks and digits of any script.
_WORD = r"[\p{L}\p{M}\p{N}]+"


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case; none for NULL."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0)))
