"""URL validity and domain rules on made-up URLs with the results they must give."""

from pyspark.sql import functions as F

from tidemark.functions.urls import url_domain, url_is_valid

CASES = [  # url, valid, domain
    ("https://www.example.com/a", True, "example.com"),
    ("https://awww.example.com/", True, "aexample.com"),
    ("https://WWW.Example.com:8443/x", True, "WWW.Example.com:8443"),
    ("https://example.com/a b", True, "example.com"),
    ("ftp://example.com", True, "example.com"),
    ("//example.com/a", False, "example.com"),
    ("example.com/a", False, ""),
    ("mailto:a@example.com", False, ""),
    ("http://[bad", False, "unknown"),
    ("h:8443/a", False, ""),
    ("https://user@www.h.example/p?q=1#f", True, "user@h.example"),
    ("", False, ""),
    ("https://", False, ""),
    ("https:///path", False, ""),
    ("https://h.example?u=http://other.example/", True, "h.example"),
    ("https://h.example#/x", True, "h.example"),
    ("http://[::1]:80/x", True, "[::1]:80"),
    ("1http://h.example/", False, ""),
    ("https://www.www.h.example", True, "h.example"),
]


def test_fixed_cases(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in CASES], "url string")
    got = {r["url"]: (r["v"], r["d"]) for r in
           df.select("url", url_is_valid(F.col("url")).alias("v"), url_domain(F.col("url")).alias("d")).collect()}
    for url, valid, domain in CASES:
        assert got[url] == (valid, domain), url
