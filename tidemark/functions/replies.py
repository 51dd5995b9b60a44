"""Scorer replies: the fixed clean-up, strict parsing, and typed scores.

The clean-up reproduces the pipeline's lossy repair on purpose (it deletes
spaces inside strings and turns a doubled quote into one).  Parsing is strict
JSON: the repaired text must be exactly one object.  Spark's JSON readers
accept trailing text, so the text is wrapped as ``[<reply>,"<digest>"]`` and parsed
as a variant; only a two-element array whose first element is an object and
whose second is the sentinel passes.  Field values are kept as compact JSON
text, as the pipeline later converts them with Python-like ``float`` rules.

The steps add columns one stage at a time (``with_*`` functions): each stage
refers to the previous stage's columns, so an expensive value such as the
parsed variant is computed once per row rather than once per use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ASPECTS

# White space stripped from both ends of a reply (Unicode-aware, plus the
# ASCII separators U+001C-U+001F that Python also treats as white space).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_FENCE = "```"
# A decimal number as Python's float() reads it (underscores between digits allowed).
_FLOAT_TEXT = (r"^[+-]?((\d(_?\d)*)(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?$")
_NUMBER_TYPES = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"
_EMPTY_OBJECT = "{}"


def repair(reply: Column) -> Column:
    """The fixed reply clean-up; NULL for a fenced reply without a newline."""
    s = F.regexp_replace(reply, _EDGE_SPACE, "")
    after_first = F.regexp_extract(s, r"(?s)^[^\n]*\n(.*)$", 1)
    # drop the last newline and what follows it, if a newline remains
    without_last = F.regexp_replace(after_first, r"(?s)\n[^\n]*$", "")
    body = F.when(~s.startswith(_FENCE), s).when(s.contains("\n"), without_last)
    squeezed = F.regexp_replace(body, "[\n \t]", "")
    out = F.replace(squeezed, F.lit("}{"), F.lit("},{"))
    out = F.replace(out, F.lit('""'), F.lit('"'))
    return F.replace(out, F.lit(",,"), F.lit(","))


def _sql(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_NUMBER = f"rlike({{t}}, {_sql(_NUMBER_TYPES)})"


def _is_number(t: str) -> str:
    return _NUMBER.format(t=t)


def _truthy(v: str, t: str) -> str:
    """SQL: Python truthiness of JSON value ``v`` of variant type ``t`` (absent is falsy)."""
    return (f"({v} IS NOT NULL AND NOT to_json({v}) IN ('null', 'false', '\"\"', '[]', '{{}}') "
            f"AND NOT coalesce({_is_number(t)} AND try_variant_get({v}, '$', 'double') = 0, false))")


def _json_text(v: str, t: str, key: str) -> str:
    """SQL: compact JSON text of ``v``, the value under ``key`` of the reply.

    Objects, arrays and numbers are copied from the reply text, keeping key
    order and Python-like number rendering; strings, booleans and null are
    rendered from the variant so that strings keep their quotes.
    """
    return (f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN startswith({t}, 'OBJECT') OR startswith({t}, 'ARRAY') OR {_is_number(t)} "
            f"THEN _texts.{key} ELSE to_json({v}) END")


def _stage(df: DataFrame, **cols: str) -> DataFrame:
    return df.selectExpr("*", *[f"{expr} AS {name}" for name, expr in cols.items()])


_PICKED = {"o1": "overall_sentiment", "o2": "sentiment", "c1": "confidence_score",
           "c2": "confidence", "a": "aspects"}


def _present(v: str, t: str) -> str:
    """SQL: the key is there and its value is not JSON null."""
    return f"({v} IS NOT NULL AND {t} <> 'VOID')"


def with_parse(df: DataFrame, repaired: str = "repaired", usable: str | None = None,
               zero_is_missing: bool = True) -> DataFrame:
    """Add ``parsed`` (exactly one strict JSON object) and the picked score
    fields as JSON text: ``overall`` (``overall_sentiment`` when truthy, else
    ``sentiment``), ``confidence`` (``confidence_score`` when truthy, else
    ``confidence``) and ``aspects``.  Fields are NULL unless parsed (and the
    SQL condition ``usable`` holds, when given).  Of a repeated key the last
    value counts.

    By default a falsy primary value (0, '', false, null, empty) falls back to
    the alias key, so a score of exactly 0 without an alias fails the article;
    with ``zero_is_missing=False`` any present, non-null primary value is kept.
    """
    r = f"`{repaired}`"
    # the parser ignores what follows a whole value, so the text must be followed by its own digest
    w = _stage(df, _w=f"""try_parse_json(concat('[', {r}, ',"', md5({r}), '"]'))""")
    w = _stage(w, _obj="try_variant_get(_w, '$[0]', 'variant')",
               _size="array_size(try_variant_get(_w, '$', 'array<variant>'))",
               _end="try_variant_get(_w, '$[1]', 'string')")
    parsed = (f"coalesce({r} IS NOT NULL AND _w IS NOT NULL AND _size = 2 AND _end = md5({r}) "
              f"AND startswith(schema_of_variant(_obj), 'OBJECT'), false)")
    w = _stage(w, parsed=parsed,
               **{f"_{t}": f"variant_get(_obj, '$.{k}', 'variant')" for t, k in _PICKED.items()})
    fields = ", ".join(f"{k} string" for k in _PICKED.values())
    w = _stage(w, _texts=f"from_json({r}, '{fields}')", **{f"_{t}_t": f"schema_of_variant(_{t})" for t in _PICKED})

    def text(tag: str) -> str:
        return _json_text(f"_{tag}", f"_{tag}_t", _PICKED[tag])

    keep_first = _truthy if zero_is_missing else _present

    def pick(first: str, second: str) -> str:
        return f"CASE WHEN {keep_first(f'_{first}', f'_{first}_t')} THEN {text(first)} ELSE {text(second)} END"

    keep = "parsed" if usable is None else f"(parsed AND ({usable}))"
    w = _stage(w, overall=f"CASE WHEN {keep} THEN {pick('o1', 'o2')} END",
               confidence=f"CASE WHEN {keep} THEN {pick('c1', 'c2')} END",
               aspects=f"CASE WHEN {keep} THEN {text('a')} END")
    return w.drop(*[c for c in w.columns if c.startswith("_")])


def _float_of(v: str, t: str) -> tuple[str, str]:
    """SQL: Python ``float()`` of a JSON value: (value, error type or NULL)."""
    s = f"try_variant_get({v}, '$', 'string')"
    value = (f"CASE WHEN {_is_number(t)} THEN try_variant_get({v}, '$', 'double') "
             f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN try_variant_get({v}, '$', 'boolean') THEN 1.0D ELSE 0.0D END "
             f"WHEN {t} = 'STRING' AND rlike({s}, {_sql(_FLOAT_TEXT)}) "
             f"THEN try_cast(replace({s}, '_', '') AS DOUBLE) END")
    error = (f"CASE WHEN {v} IS NULL OR NOT ({_is_number(t)} OR {t} IN ('BOOLEAN', 'STRING')) THEN 'TypeError' "
             f"WHEN ({value}) IS NULL THEN 'ValueError' END")
    return value, error


def _clamp(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN greatest(-1.0D, least(1.0D, {x})) END"


def with_normalize(df: DataFrame, overall: str = "overall", confidence: str = "confidence",
                   aspects: str = "aspects") -> DataFrame:
    """Add typed, clamped scores and the four aspect records from picked JSON texts.

    Adds ``overall_sentiment``, ``confidence_score``, each aspect's
    ``<A>_sentiment`` and ``<A>_relevant``, and ``error_type``: the first
    failure in the order overall, confidence, then the aspects.  A row with an
    error has every score column NULL.
    """
    empty = f"parse_json('{_EMPTY_OBJECT}')"
    w = _stage(df, _ov=f"try_parse_json(`{overall}`)", _cv=f"try_parse_json(`{confidence}`)",
               _av=f"coalesce(try_parse_json(`{aspects}`), {empty})")
    w = _stage(w, _ov_t="schema_of_variant(_ov)", _cv_t="schema_of_variant(_cv)", _av_t="schema_of_variant(_av)",
               **{f"_n_{a}": f"coalesce(try_variant_get(_av, '$.{a}', 'variant'), {empty})" for a in ASPECTS})
    nodes = {}
    for a in ASPECTS:
        nodes[f"_n_{a}_t"] = f"schema_of_variant(_n_{a})"
        nodes[f"_r_{a}"] = f"try_variant_get(_n_{a}, '$.relevant', 'variant')"
        nodes[f"_s_{a}"] = f"try_variant_get(_n_{a}, '$.sentiment', 'variant')"
    w = _stage(w, **nodes)
    w = _stage(w, **{f"_{k}_{a}_t": f"schema_of_variant(_{k}_{a})" for a in ASPECTS for k in ("r", "s")})

    o_val, o_err = _float_of("_ov", "_ov_t")
    c_val, c_err = _float_of("_cv", "_cv_t")
    values = {"_o": o_val, "_o_err": o_err, "_c": c_val, "_c_err": c_err}
    for a in ASPECTS:
        rel, rel_t = f"_r_{a}", f"_r_{a}_t"
        values[f"_rel_{a}"] = (f"CASE WHEN {rel} IS NULL THEN false WHEN {rel_t} = 'VOID' THEN CAST(NULL AS BOOLEAN) "
                               f"WHEN {rel_t} = 'BOOLEAN' THEN try_variant_get({rel}, '$', 'boolean') "
                               f"ELSE {_truthy(rel, rel_t)} END")
    w = _stage(w, **values)

    aspect_cols = {}
    for a in ASPECTS:
        sent, sent_t = f"_s_{a}", f"_s_{a}_t"
        s_val, s_err = _float_of(sent, sent_t)
        active = f"coalesce(_rel_{a}, false)"
        aspect_cols[f"_sent_{a}"] = (f"CASE WHEN {active} THEN CASE WHEN {sent} IS NULL THEN 0.0D "
                                     f"ELSE {s_val} END END")
        aspect_cols[f"_err_{a}"] = (f"CASE WHEN NOT startswith(_av_t, 'OBJECT') OR NOT startswith(_n_{a}_t, 'OBJECT') "
                                    f"THEN 'AttributeError' WHEN {active} AND {sent} IS NOT NULL THEN {s_err} END")
    w = _stage(w, **aspect_cols)
    errors = ["_o_err", "_c_err"] + [f"_err_{a}" for a in ASPECTS]
    base = w.drop("error_type") if "error_type" in w.columns else w
    w = _stage(base, error_type=f"coalesce({', '.join(errors)})")
    out = {"overall_sentiment": f"CASE WHEN error_type IS NULL THEN {_clamp('_o')} END",
           "confidence_score": f"CASE WHEN error_type IS NULL THEN {_clamp('_c')} END"}
    for a in ASPECTS:
        out[f"{a}_sentiment"] = f"CASE WHEN error_type IS NULL THEN _sent_{a} END"
        out[f"{a}_relevant"] = f"CASE WHEN error_type IS NULL THEN _rel_{a} END"
    w = _stage(w.drop(*[c for c in out if c in w.columns]), **out)
    return w.drop(*[c for c in w.columns if c.startswith("_")])
