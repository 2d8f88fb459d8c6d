"""Judge URLs by a few host rules and, where none fits, by which of two character models explains them better."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table
from shelfwise.llm.hashing import mixed, text_chunks

#: Verdict and rule: a host, its subdomains, and the start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Longest context, in bytes, that a model looks back.
ORDER = 6
#: Examples of each verdict that the models learn from, at most, and the longest URL among them, in characters.
EXAMPLES = 20_000
EXAMPLE_CHARS = 500
#: Share of the examples that calibrates the score instead.
CALIBRATING = 5
_SYMBOLS = 257
_START, _END = np.uint64(257), np.uint64(256)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for URLs without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, rest = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(on_host & F.startswith(path, F.lit("/" + rest)), F.struct(
            F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All URLs as symbols, A-Z in lower case, each closed by an end: (symbols, row of each, place in its URL)."""
    upper = (data >= 65) & (data <= 90)
    found = np.insert(data.astype(np.uint64) + np.uint64(32) * upper, offsets[1:], _END)
    sizes = np.diff(offsets) + 1
    first = np.cumsum(sizes) - sizes
    return found, np.repeat(np.arange(len(sizes)), sizes), np.arange(len(found)) - np.repeat(first, sizes)


def contexts(found: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 0 to ORDER symbols of context: the positions that have so many before them, and a key of the context.

    The start of a URL counts as a symbol of context.
    """
    at, keys = np.arange(len(found)), np.zeros(len(found), dtype=np.uint64)
    for k in range(ORDER + 1):
        yield at, keys
        some = place[at] >= k
        at, keys = at[some], keys[some]
        before = np.where(place[at] == k, _START, found[np.maximum(at - k - 1, 0)])
        keys = mixed(keys * np.uint64(3) + before + np.uint64(1 + 1000 * k))


def _pair(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return mixed(context + (symbol + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class MarkovModel:
    """How often each symbol followed each context, and how many different ones did."""

    pairs: np.ndarray
    pair_n: np.ndarray
    contexts: np.ndarray
    context_n: np.ndarray
    context_kinds: np.ndarray

    @classmethod
    def learn(cls, data: np.ndarray, offsets: np.ndarray) -> MarkovModel:
        found, _, place = symbols(data, offsets)
        seen = [(keys, _pair(keys, found[at])) for at, keys in contexts(found, place)]
        context = np.concatenate([c for c, _ in seen])
        pairs, first, pair_n = np.unique(np.concatenate([p for _, p in seen]), return_index=True, return_counts=True)
        known, context_n = np.unique(context, return_counts=True)
        return cls(pairs, pair_n, known, context_n, np.unique(context[first], return_counts=True)[1])

    def log_likelihood(self, found: np.ndarray, row: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
        """Natural log probability of each of ``n`` URLs.

        A symbol's probability in a context is smoothed with that in the next
        shorter one, by the number of different symbols that followed the
        context (Witten-Bell); contexts that were never seen leave it as it is.
        """
        chance = np.full(len(found), 1.0 / _SYMBOLS)
        for at, keys in contexts(found, place):
            where = np.minimum(np.searchsorted(self.contexts, keys), len(self.contexts) - 1)
            known = self.contexts[where] == keys
            at, keys, where = at[known], keys[known], where[known]
            pair = _pair(keys, found[at])
            near = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            times = np.where(self.pairs[near] == pair, self.pair_n[near], 0)
            kinds = self.context_kinds[where]
            chance[at] = (times + kinds * chance[at]) / (self.context_n[where] + kinds)
        return np.bincount(row, np.log(chance), n)


@dataclass
class UrlJudge:
    """Two models, and the line that turns their difference a symbol into the log odds of acceptance."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    level: float = 0.0

    def differences(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        found, row, place = symbols(data, offsets)
        n = len(offsets) - 1
        both = [m.log_likelihood(found, row, place, n) for m in (self.accepted, self.rejected)]
        return (both[0] - both[1]) / np.bincount(row, minlength=n)

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each URL belongs to the accepted ones."""
        odds = np.clip(self.slope * self.differences(data, offsets) + self.level, -50, 50)
        return 1 / (1 + np.exp(-odds))


def _bytes(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [u.encode() for u in urls]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def calibrated_line(differences: np.ndarray, accepted: np.ndarray) -> tuple[float, float]:
    """Slope and level of the log odds, by logistic regression in which both verdicts weigh the same."""
    weight = np.where(accepted, 0.5 / accepted.sum(), 0.5 / (~accepted).sum())
    scale = max(float(np.abs(differences).max()), 1e-9)
    x = np.stack([differences / scale, np.ones(len(differences))])
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-line @ x))
        # A small penalty keeps the line finite where the examples can be told apart without error.
        slope = x @ (weight * (accepted - chance)) - 1e-3 * line
        bend = (x * (weight * chance * (1 - chance))) @ x.T + 1e-3 * np.eye(2)
        line = line + np.linalg.solve(bend, slope)
    return float(line[0] / scale), float(line[1])


def learn_judge(accepted: list[str], rejected: list[str]) -> UrlJudge | None:
    """Learn from examples; None unless there are at least two of either verdict."""
    if min(len(accepted), len(rejected)) < 2:
        return None
    hold = [slice(0, max(1, len(x) // CALIBRATING)) for x in (accepted, rejected)]
    learn = [x[h.stop:] for x, h in zip((accepted, rejected), hold)]
    judge = UrlJudge(*[MarkovModel.learn(*_bytes(x)) for x in learn])
    held = [accepted[hold[0]], rejected[hold[1]]]
    differences = judge.differences(*_bytes([*held[0], *held[1]]))
    judge.slope, judge.level = calibrated_line(differences, np.arange(len(differences)) < len(held[0]))
    return judge


def score_urls(pages: DataFrame, judge: UrlJudge | None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that ``url`` belongs to the accepted ones.

    It is null for null and empty URLs, and for all without a judge.
    """
    plain = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c != "score"])
    if judge is None:
        return plain.withColumn("score", F.lit(None).cast("double"))
    shared = pages.sparkSession.sparkContext.broadcast(judge)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("url")):
                part = batch.slice(row, len(offsets) - 1)
                scores = pa.array(shared.value.chances(data, offsets), mask=np.diff(offsets) == 0)
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema), "score double"])
    return plain.mapInArrow(run, schema)


def examples(urls: DataFrame, most: int) -> list[str]:
    """At most ``most`` different URLs, spread evenly and the same in every run."""
    short = urls.select("url").where(F.length("url").between(1, EXAMPLE_CHARS)).distinct()
    return [r.url for r in short.orderBy(F.xxhash64("url"), "url").limit(most).collect()]


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, most_examples: int = EXAMPLES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to each row with a ``url``.

    The longest fitting rule decides.  For all other URLs, two character models
    do, learnt from at most ``most_examples`` URLs that rules allow and as many
    that they block: a URL is allowed if its ``score`` is 0.5 or more.  URLs
    without a score (null, empty, or no examples to learn from) are allowed.
    Old columns of these names are replaced.
    """
    added = ("host", "path", "rule", "score", "verdict")
    host, path = url_parts(F.col("url"))
    parts = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in added], host.alias("host"), path.alias("path"))
    found = parts.withColumn("verdict", fitting_rule(F.col("host"), F.col("path"), rules))
    decided = found.select("url", F.col("verdict.verdict").alias("verdict"))
    judge = learn_judge(*[examples(decided.where(F.col("verdict") == v), most_examples) for v in ("allow", "block")])
    scored = score_urls(found.withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")}), judge)
    own = F.when(F.col("score") < 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", own))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl or keep, judged by their URLs alone."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
