"""Text out of HTML, with regular expressions evaluated in the JVM.

Two rules are offered:

* ``html_text`` — the text nodes of a fragment (a social post's content), each
  stripped, empty ones dropped, joined with one space, entities decoded.
* ``page_text`` — the main text of a whole fetched page: script, style, nav and
  footer elements and comments go first (pages hide ``</p>`` inside scripts
  and leave tags unclosed), then the first ``<article>``, else ``<main>``, else
  ``<body>``, else the whole page is kept, tags are removed, entities decoded
  and white space collapsed.

Regular expressions cannot equal a real HTML parser on every input; these
rules are written for the pages the scrapers land and are tested on them.
"""

from collections import defaultdict
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Browsers read the references 128 to 159 as Windows-1252, where that has a character.
_WINDOWS = {chr(n): bytes([n]).decode("cp1252", "ignore") for n in range(128, 160)}
_WINDOWS = {control: char for control, char in _WINDOWS.items() if char}
_LONGEST_REFERENCE = max(map(len, html5))

_DROP_ELEMENTS = ("script", "style", "nav", "footer")


def _named(name: Column) -> Column:
    """The character that HTML has for a name; NULL for an unknown one.

    Names are looked up among those with the same first letter and length, as a
    map is searched from its start.
    """
    groups = defaultdict(dict)
    for key, char in html5.items():
        if key.endswith(";"):
            groups[f"{key[0]}{len(key) - 1}"][key[:-1]] = char
    literal = lambda pairs: F.create_map(*(x for key, value in pairs.items() for x in (F.lit(key), value)))
    table = literal({group: literal({k: F.lit(v) for k, v in names.items()}) for group, names in groups.items()})
    return F.try_element_at(F.try_element_at(table, F.concat(F.substring(name, 1, 1), F.length(name).cast("string"))), name)


def _numbered(digits: Column, base: int, pattern: str) -> Column:
    """The character with a number; U+FFFD for zero, surrogates and numbers beyond Unicode, NULL for no number."""
    code = F.conv(F.regexp_replace(digits, "^0+(?=.)", ""), base, 10).try_cast("long")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code)), 8, "0")), "utf-32")
    return F.when(digits.rlike(pattern), F.coalesce(F.translate(char, "".join(_WINDOWS), "".join(_WINDOWS.values())), F.lit("\ufffd")))


def decode_entities(c: Column) -> Column:
    """Decode '&#NNN;', '&#xHH;' and all named references of HTML in one pass, left to right.

    References must end with a semicolon; unknown ones stay as they are.
    """
    def one(p):
        end = F.instr(p, F.lit(";"))
        ref = F.substring(p, F.lit(2), end - 2)
        char = (F.when(~p.startswith("&") | (end < 3), None)
                .when(ref.startswith("#x") | ref.startswith("#X"), _numbered(F.substring(ref, F.lit(3), end), 16, "^[0-9A-Fa-f]+$"))
                .when(ref.startswith("#"), _numbered(F.substring(ref, F.lit(2), end), 10, "^[0-9]+$"))
                .when(end <= _LONGEST_REFERENCE + 1, _named(ref)))
        return F.coalesce(F.concat(char, F.substring(p, end + 1, F.length(p))), p)

    return F.when(c.contains("&"), F.array_join(F.transform(F.split(c, "(?=&)"), one), "")).otherwise(c)


def _drop_markup(c: Column) -> Column:
    # one pass from the left: each comment and dropped element runs to its own end
    tags = "|".join(_DROP_ELEMENTS)
    return F.regexp_replace(c, rf"(?is)<!--.*?(?:-->|$)|<({tags})\b[^>]*>.*?(?:</\1\s*>|$)", "")


def _section(c: Column, tag: str) -> Column:
    return F.regexp_extract(c, rf"(?is)<{tag}\b[^>]*>(.*?)(?:</{tag}\s*>|$)", 1)


def with_page_text(df: DataFrame, html: str, out: str, when: Column | None = None) -> DataFrame:
    """Add column ``out``: the main text of the page in column ``html`` (see
    module docstring), NULL for a NULL page or where ``when`` is false.

    The cleaned page is a column of its own, so the section tests and
    extractions that follow read it rather than repeating the clean-up.
    """
    page = F.col(html) if when is None else F.when(when, F.col(html))
    staged = df.withColumn("_pt_cleaned", _drop_markup(page))
    c = F.col("_pt_cleaned")
    region = (F.when(c.rlike(r"(?i)<article\b"), _section(c, "article"))
              .when(c.rlike(r"(?i)<main\b"), _section(c, "main"))
              .when(c.rlike(r"(?i)<body\b"), _section(c, "body"))
              .otherwise(c))
    staged = staged.withColumn("_pt_region", region)
    text = decode_entities(F.regexp_replace(F.col("_pt_region"), r"<[^>]*>", ""))
    staged = staged.withColumn("_pt_text", text)
    collapsed = F.regexp_replace(F.regexp_replace(F.col("_pt_text"), r"(?U)\s+", " "), r"^ | $", "")
    return staged.withColumn(out, collapsed).drop("_pt_cleaned", "_pt_region", "_pt_text")


def html_text(fragment: Column) -> Column:
    """Text nodes of an HTML fragment, stripped, non-empty, joined by one space.

    A NULL fragment gives ''.
    """
    cleaned = F.regexp_replace(fragment, r"(?s)<!--.*?(?:-->|$)", "<>")
    nodes = F.split(cleaned, r"<[^>]*>")
    stripped = F.transform(
        nodes, lambda n: F.regexp_replace(decode_entities(n), r"(?U)^\s+|\s+$", ""))
    kept = F.filter(stripped, lambda n: n != "")
    return F.coalesce(F.array_join(kept, " "), F.lit(""))
