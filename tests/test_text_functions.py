"""Language tags, URL hosts, registrable domains and markup on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendmill.functions.language import normalize_language, resolved_language
from trendmill.functions.text import collapse_whitespace, unicode_trim
from trendmill.functions.urls import url_host, url_is_invalid
from trendmill.operators.domains import root_domains

TITLE = "orig:title_original"
DESC = "orig:description_original"


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_normalize_language_truncates(spark):
    cases = {"EN": "en", "en-US": "en", "e-n": "en", "ger": "ge", "12": "12", "e1": "e1",
             "e": None, "": None, " fr_FR ": "fr", "de-de\n": "de", "english": "en",
             "?": None, "und": "un", None: None, "　ru ": "ru"}
    df = one_col(spark, list(cases)).select("v", normalize_language(F.col("v")).alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert got == cases


def test_resolved_language_prefers_item_then_feed_then_english(spark):
    df = spark.createDataFrame([("es", "de"), (None, "de"), (None, None), ("12", "en")],
                               "i string, f string")
    got = [r.l for r in df.select(resolved_language(F.col("i"), F.col("f")).alias("l")).collect()]
    assert got == ["es", "de", "en", "12"]


def test_unicode_trim_and_collapse(spark):
    df = one_col(spark, ["  a \t b ", "\x1cx\x1f", None])
    rows = df.select(unicode_trim(F.col("v")).alias("t"),
                     collapse_whitespace(F.col("v")).alias("c")).collect()
    assert [(r.t, r.c) for r in rows] == [("a \t b", "a b"), ("x", "x"), (None, None)]


@pytest.mark.parametrize("url,host,invalid", [
    # The host ends at a slash, a question mark or a number sign.
    ("gopher+x://Mill.Example/a", "mill.example", False),
    ("gopher+x://mill.example?a/b", "mill.example", False),
    ("gopher+x://mill.example#a", "mill.example", False),
    # User info, through the last at sign, and port go.
    ("s://u@v:w@mill.example:1", "mill.example", False),
    # Without '://' the text starts with the host, unless it brings slashes of its own.
    ("mill.example:1/a", "mill.example", False),
    ("//mill.example/a", "", False),
    ("mill.example?u=s://other.example", "", False),
    ("", "", False),
    # Brackets enclose an IPv6 literal; only an open one makes the address invalid.
    ("s://[FE80::7]:1/a", "fe80::7", False),
    ("s://[fe80::7/a", "", True),
    ("s://mi]ll.example/a", "mi]ll.example", False),
    ("s://]mill[/a", "", True),
    ("s://mill.example/[a", "mill.example", False),
])
def test_url_host(spark, url, host, invalid):
    r = one_col(spark, [url]).select(url_host(F.col("v")).alias("h"),
                                     url_is_invalid(F.col("v")).alias("bad")).first()
    assert r.bad == invalid
    if not invalid:
        assert r.h == host


def test_root_domains_follow_suffix_rules(spark):
    """One feed for each way to find a publisher, named after it."""
    rules = spark.createDataFrame([("zz",), ("shop.zz",), ("*.isle",), ("!port.isle",)], "rule string")
    cases = {
        "pinned": ("s://a.b.zz", "Any.Thing", "Any.Thing"), "pinned without address": (None, "x", "x"),
        "empty pin": ("s://a.b.zz", "", "b.zz"), "no address": (None, None, None), "empty address": ("", None, ""),
        "no host": ("s:///a", None, ""), "open bracket": ("s://[1", None, None), "lone closing bracket": ("s://a]b.c.zz", None, "c.zz"),
        "local": ("s://LocalHost:1", None, "localhost"), "IPv4": ("s://9.8.7.6", None, "9.8.7.6"), "IPv6": ("s://[9::8]", None, "9::8"),
        "longest rule": ("s://a.b.shop.zz", None, "b.shop.zz"), "any label": ("s://a.b.c.isle", None, "b.c.isle"),
        "exception": ("s://a.b.port.isle", None, "port.isle"), "no rule": ("s://a.b.qq", None, "b.qq"),
        "a suffix itself": ("s://shop.zz", None, "shop.zz"), "one label": ("s://mill", None, "mill"),
    }
    feeds = spark.createDataFrame([(name, url, pin) for name, (url, pin, _) in cases.items()], "id string, url string, root_domain string")
    found = {r.feed_id: (r.root_domain, r.valid) for r in root_domains(feeds, rules).collect()}
    assert found == {name: (domain, domain is not None) for name, (_, _, domain) in cases.items()}


T, D = "<orig:title_original>", "<orig:description_original>"
TE, DE = "</orig:title_original>", "</orig:description_original>"


def _urllib_host(url: str) -> tuple[str | None, bool]:
    """Host as urllib.parse reads an address (prefixed with '//' when it has no '://')."""
    from urllib.parse import urlsplit
    text = url if "://" in url else "//" + url
    try:
        return (urlsplit(text).hostname or ""), False
    except ValueError:
        return None, True


def test_url_host_agrees_with_urllib_on_generated_addresses(spark):
    # Made-up addresses. Brackets hold well-formed IPv6 literals, or are left
    # unclosed: only an unclosed bracket makes an address invalid here, while
    # urllib also rejects a closed bracket around something that is not IPv6.
    import random
    rng = random.Random(11)
    label = lambda: "".join(rng.choice("abcXYZ019-") for _ in range(rng.randint(1, 6)))
    hosts = [lambda: ".".join(label() for _ in range(rng.randint(1, 4))),
             lambda: ".".join(str(rng.randint(0, 300)) for _ in range(4)),
             lambda: "[" + rng.choice(["::1", "fd00::1", "2001:DB8::a0b", "fe80::1:2"]) + "]",
             lambda: "[fd00::" + label(),
             lambda: "localhost", lambda: ""]
    urls = []
    for _ in range(400):
        url = rng.choice(["http://", "https://", "HTTP://", "feed://", "//", "", "x+y.z://"])
        url += rng.choice(["", "user@", "a:b@", "@"]) + rng.choice(hosts)()
        url += rng.choice(["", ":80", ":", ":8443"])
        url += rng.choice(["", "/", "/rss.xml", "/a?b=c", "?q=http://other.org/x", "#f", "/p#x?y"])
        urls.append(url)
    rows = one_col(spark, urls).select("v", url_host(F.col("v")).alias("h"),
                                       url_is_invalid(F.col("v")).alias("bad")).collect()
    for r in rows:
        host, invalid = _urllib_host(r.v)
        assert r.bad == invalid, r.v
        if not invalid:
            assert r.h == host, r.v
