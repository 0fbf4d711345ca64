"""Allow or block page addresses by rules and by the words in host and path.

Rules name a host with its subdomains and the start of a path; the longest that
fits decides. Other addresses are judged by their words. Host names run words
together, so each run of letters is split at its likeliest places (Viterbi) under
word frequencies counted over the pages' own text, and multinomial naive Bayes
scores the words. Words it has not learnt say nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written
from ledgerflow.sources.tables import read_table, spread

ALLOW, BLOCK = "allow", "block"
#: (host, start of the path, verdict)
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
#: Labelled names as words, to learn from where a caller has none of their own.
BLOCKED_NAMES = (
    "online casino", "casino bonus", "sports bets", "bet now", "betting tips",
    "poker room", "free poker", "slots jackpot", "lucky slots", "roulette win", "lottery win", "gambling",
    "adult", "adult video", "adult chat", "xxx", "xxx video", "porn", "free porn", "porn tube",
    "sex", "sex cam", "live sex", "nude", "nude cam", "escort", "hot escort", "erotic",
    "viagra", "cheap viagra", "replica watches", "payday loan", "fast payday", "warez", "crack keygen", "torrent",
    "spam", "link farm", "ads server", "click track", "popup ads", "malware", "phishing login",
)
ALLOWED_NAMES = (
    "news", "daily news", "local news", "weather", "city weather", "library", "public library", "university",
    "university press", "school", "music school", "science", "science journal", "health", "health care", "hospital",
    "museum", "art museum", "history", "travel", "travel guide", "recipes", "cooking recipes", "garden", "books",
    "book shop", "sports", "football club", "music", "film", "video", "live chat", "free software", "online shop",
    "open source", "blog", "photo blog", "forum", "wiki", "maps", "city guide", "bank", "jobs", "research", "docs",
    "support", "law", "games", "kids games", "family",
)
LONGEST_WORD = 20
#: Frequency that a learnt word has at least, and what a count of zero counts as in naive Bayes.
LEAST_SHARE, SMOOTHING = 1e-5, 0.1


def learnt_words(blocked: Sequence[str], allowed: Sequence[str]) -> dict[str, float]:
    """For every word of the labelled names, how much it speaks for blocking (natural logarithm of odds)."""
    bad, good = (Counter(w for name in names for w in name.split()) for names in (blocked, allowed))
    words = bad.keys() | good.keys()
    total = [sum(c.values()) + SMOOTHING * len(words) for c in (bad, good)]
    return {w: math.log((bad[w] + SMOOTHING) / total[0]) - math.log((good[w] + SMOOTHING) / total[1]) for w in words}


def split_name(name: str, costs: dict[tuple[int, int], float], total: float) -> list[str]:
    """The likeliest words that make up ``name``.

    ``costs`` has minus the logarithm of the frequency of known words by (start, end).
    An unknown word of n letters is taken to be 10**n times rarer than a single sight.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get(
            (start, end), math.log(total) + (end - start) * math.log(10)), start)
            for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, form, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits the columns host and path, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n) of all runs of letters a-z in the pages' text, markup left out."""
    text = F.lower(F.regexp_replace("html", r"<[^>]*>", " "))
    return (spread(pages.select("html")).select(F.explode(F.split(text, "[^a-z]+")).alias("word"))
            .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))


def name_scores(names: DataFrame, counts: DataFrame, learnt: dict[str, float]) -> DataFrame:
    """(name, words, score) of distinct runs of letters; a score above 0 speaks for blocking."""
    total = float(counts.agg(F.sum("n")).first()[0] or 1)
    starts = F.sequence(F.lit(1), F.length("name"))
    lengths = F.sequence(F.lit(1), F.lit(LONGEST_WORD))
    pieces = (names.select("name", F.explode(starts).alias("start")).select("name", "start", F.explode(lengths).alias("size"))
              .where(F.col("start") + F.col("size") <= F.length("name") + 1)
              .withColumn("word", F.substring("name", F.col("start"), F.col("size"))))
    known = (pieces.join(counts, "word").groupBy("name")
             .agg(F.collect_list(F.struct("start", "size", "n")).alias("known")))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = []
            for name, found in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist()):
                costs = {(start, start + len(w)): -math.log(LEAST_SHARE) for w in learnt
                         for start in range(len(name)) if name.startswith(w, start)}
                for k in found or []:
                    span = (k["start"] - 1, k["start"] - 1 + k["size"])
                    costs[span] = min(costs.get(span, math.inf), -math.log(k["n"] / total))
                split.append(split_name(name, costs, total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), pa.array(split, pa.list_(pa.string())),
                 pa.array([sum(learnt.get(w, 0.0) for w in words) for words in split], pa.float64())],
                ["name", "words", "score"])

    return names.join(known, "name", "left").mapInArrow(scored, "name string, words array<string>, score double")


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                    blocked: Sequence[str] = BLOCKED_NAMES, allowed: Sequence[str] = ALLOWED_NAMES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url, html).

    ``blocked`` and ``allowed`` are labelled names to learn from, written as lower-case words.
    A null address has an empty host and path. Repeated rows are judged each.
    ``score`` is the natural logarithm of the odds for blocking, null where a rule decides.
    """
    host, path = address_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", fitting_rule(rules))
    letters = F.array_remove(F.split(F.lower(F.concat_ws(" ", "host", "path")), "[^a-z]+"), "")
    open_cases = written(split.where("found is null").select("host", "path").distinct()
                         .withColumn("names", letters), "open-addresses")
    scores = written(name_scores(open_cases.select(F.explode("names").alias("name")).distinct(),
                                 written(word_counts(pages), "word-counts"),
                                 learnt_words(blocked, allowed)).where("score != 0"), "name-scores")
    prior = math.log(len(blocked) / len(allowed))
    judged = written(open_cases.select("host", "path", F.explode("names").alias("name")).join(scores, "name")
                     .groupBy("host", "path").agg((F.sum("score") + prior).alias("score")), "address-scores")
    score = F.when(F.col("found").isNull(), F.coalesce("score", F.lit(prior)))
    verdict = F.coalesce("found.verdict", F.when(score > 0, BLOCK).otherwise(ALLOW))
    return split.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), score.alias("score"))


def page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page of the ``pages`` table."""
    return judge_addresses(read_table(spark, folder, "pages"))
