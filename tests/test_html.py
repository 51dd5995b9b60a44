"""Text out of HTML, against plain-Python versions of the same rules."""

import html
import html.entities
import json
import re
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tidemark.functions.html import decode_entities, html_text, with_page_text
from tidemark.plans.common import load


def py_page_text(page):
    if page is None:
        return None
    s = re.sub(r"(?s)<!--.*?(?:-->|$)", "", page)
    for tag in ("script", "style", "nav", "footer"):
        s = re.sub(rf"(?is)<{tag}\b[^>]*>.*?(?:</{tag}\s*>|$)", "", s)
    for tag in ("article", "main", "body"):
        if re.search(rf"(?i)<{tag}\b", s):
            s = re.search(rf"(?is)<{tag}\b[^>]*>(.*?)(?:</{tag}\s*>|$)", s).group(1)
            break
    s = html.unescape(re.sub(r"<[^>]*>", "", s))
    return re.sub(r"\s+", " ", s).strip()


class _Nodes(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = []

    def handle_data(self, data):
        self.nodes.append(data)


def py_html_text(fragment):
    if fragment is None:
        return ""
    p = _Nodes()
    p.feed(fragment)
    p.close()
    return " ".join(n.strip() for n in p.nodes if n.strip())


def test_page_text_matches_python_on_recorded_pages(spark, odd):
    rows = (with_page_text(load(spark, odd, "fetch_attempts"), "body", "text")
            .select("body", "text").collect())
    assert len(rows) > 100
    for r in rows:
        assert r["text"] == py_page_text(r["body"])


def test_page_text_drops_scripts_and_keeps_the_article(spark):
    page = ("<html><head><style>p{}</style></head><body><nav>Home | News</nav>"
            "<article><h1>Title</h1><p>First &amp; second<script>var s='</p><p>not text';</script>"
            " part</p><!-- note --><p>Tail &copy; 2024</p></article><footer>About</footer></body></html>")
    df = spark.createDataFrame([(page,)], "body string")
    assert with_page_text(df, "body", "t").collect()[0]["t"] == "TitleFirst & second partTail © 2024"


def test_post_text_matches_html_parser(spark, odd):
    payloads = load(spark, odd, "api_payloads").where(F.col("feed") == "posts").collect()
    contents = []
    for p in payloads:
        try:
            body = json.loads(p["body"])
        except (TypeError, ValueError):
            continue
        contents += [s.get("content") for s in body.get("statuses", []) if isinstance(s, dict)]
    contents += ["<p>a &lt;b&gt; c</p><p>  </p><br><span>d&nbsp;</span>", None, "<p>x<!-- c -->y</p>"]
    df = spark.createDataFrame([(c,) for c in contents], "content string")
    got = [r[0] for r in df.select(html_text(F.col("content"))).collect()]
    assert got == [py_html_text(c) for c in contents]


def test_every_reference_reads_as_in_a_browser(spark):
    names = [f"a&{name}b" for name in html.entities.html5 if name.endswith(";")]
    numbers = [f"&#{n};&#x{n:X};" for n in (*range(32, 127), *range(128, 160), 0, 0x1F600, 0xD800, 0x110000, 10**12) if n not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)]
    other = ["&;", "&nosuch;", "&#;", "&#x;", "a & b; c", "&amp;lt;", "&#0038;", "AT&amp;T &comma; &#146;", "&#xZZ;", "&" * 3]
    texts = names + numbers + other
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decode_entities(F.col("t"))).collect()]
    assert got == [html.unescape(t) for t in texts]
