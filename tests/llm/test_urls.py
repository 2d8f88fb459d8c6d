"""URL verdicts against plain Python rules and on held-out URLs; all URLs are made up for the test."""

import math
import random

import numpy as np
import pytest

from shelfwise.llm import urls

ODD = [None, "", "no-scheme.net/en/", "://", "http://", "HTTP://WWW.Example.NET/EN/x", "http://example.net/en/a?b=/de/", "http://net/",
       "http://a.net", "http://a.net?x=/", "http://planet/", "http://x.example.com/de/#t", "http://notexample.com/de/", "ftp://é.org/fr/ü",
       "http://a.org/fr", "http://example.com:80/de/", "a://b://c.net/", "http://a.net/\n/x", "http://long.org/" + "x" * 100_000]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    stop = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:stop]


def plain_rule(host, path, rules):
    fits = [(len(rule), verdict, rule) for verdict, rule in rules
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return max(fits, default=(0, None, None))[1:]


@pytest.fixture(scope="module")
def made():
    """Wholesome and spammy URLs under hosts that no rule knows, and examples of both that rules decide."""
    rng = random.Random(2)
    good, bad = ["library", "garden", "history", "science", "museum"], ["casino", "free-bets", "pills", "win-cash", "xxl-spam"]

    def url(words, top):
        return f"http://{rng.choice(words)}{rng.randint(1, 99)}.{top}/{rng.choice(words)}/{rng.randint(1, 999)}"

    return ([url(good, "example.net") + "?q=1" for _ in range(200)] + [url(bad, "test.net") for _ in range(200)],
            [(url(good, "example.com"), "allow") for _ in range(150)] + [(url(bad, "example.com"), "block") for _ in range(150)])


def test_rules_and_parts(spark):
    df = spark.createDataFrame([(i, u, "old", 3) for i, u in enumerate(ODD)], "page_id long, url string, host string, other int")
    found = urls.judge_urls(df).collect()
    for r, url in zip(sorted(found, key=lambda r: r.page_id), ODD):
        host, path = plain_parts(url)
        verdict, rule = plain_rule(host, path, urls.RULES)
        assert (r.host, r.path, r.rule, r.other) == (host, path, rule, 3), url
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
        assert (r.score is None) == (not url)
    assert urls.judge_urls(df.limit(0)).count() == 0


def test_urls_without_a_rule_follow_the_examples(spark, made):
    taught, asked = made
    rules = (("allow", "example.net/"), ("block", "test.net/"))
    df = spark.createDataFrame([(u,) for u in taught + [u for u, _ in asked]], "url string").repartition(4)
    verdicts = {r.url: r.verdict for r in urls.judge_urls(df, rules).collect()}
    assert sum(verdicts[u] == v for u, v in asked) >= 0.95 * len(asked)


def test_probabilities_add_up_to_one():
    model = urls.MarkovModel.learn(*urls._bytes(["abcab", "abd", "xab"]))
    for start in ("", "a", "ab", "qab", "abcabc"):
        longer = [start.encode() + bytes([b]) for b in range(256) if not 65 <= b <= 90]
        cuts = np.cumsum([0, *map(len, longer)])
        found, row, place = urls.symbols(np.frombuffer(b"".join(longer), np.uint8), cuts)
        ends = np.append(np.diff(row) != 0, True)
        whole = np.exp(model.log_likelihood(found[~ends], row[~ends], place[~ends], len(longer))).sum()
        one = urls.symbols(*urls._bytes([start]))
        total = math.exp(model.log_likelihood(*one, 1)[0]) + whole
        before = math.exp(model.log_likelihood(*[x[:-1] for x in one], 1)[0]) if start else 1.0
        # 26 capital letters are never asked for but hold a share of the first, even guess.
        assert before * 0.85 < total <= before * (1 + 1e-9)
