"""Documents whose text statistics are outliers for their language and source.

Two plain rules come first (too few words, too many repeated ones). Then each text
becomes a vector of four transformed statistics, and each pair of language and
source gets a minimum-covariance-determinant estimate of where its vectors lie:
from the rows nearest to the median, mean and covariance are computed, then again
from the three quarters of the rows nearest to those, and so on; each step lowers
the determinant. Rows at a large Mahalanobis distance are rejected.

Everything is DataFrame expressions. Sums and quantiles are merged from partial
ones, so a source with most of the rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written
from ledgerflow.sources.tables import read_table, spread

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Share of a group's rows that an estimate rests on, and refinements of it.
CORE, STEPS = 0.75, 3
#: Squared distance beyond which a text is rejected.
MAX_DISTANCE = 60.0
#: Variance that every statistic has at least: texts of any group differ by this much.
FLOOR = 0.02
VECTOR = ["x0", "x1", "x2", "x3"]

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_MARKS = "!\"#$%&'*/:;<=>?@[\\]^_`{|}~"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """Words inside runs of eight words that occur at least twice in the list."""
    size = F.lit(REPEAT_WINDOW)

    def covered(starts: Column) -> Column:
        steps = F.zip_with(F.slice(starts, F.lit(2), F.size(starts)), starts,
                           lambda later, start: F.least(size, F.coalesce(later - start, size)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def counted(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        neighbours = _held(ordered, lambda o: F.zip_with(
            o, F.slice(o, F.lit(2), F.size(o)),
            lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(
                F.array().cast("array<int>"))))
        starts = F.array_sort(F.array_distinct(F.flatten(neighbours)))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_held(starts, covered))

    runs = _held(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - size + 1), lambda i: F.xxhash64(F.slice(hashes, i, size))))
    return F.when(F.size(words) < size, 0).otherwise(_held(runs, counted))


def text_statistics(documents: DataFrame) -> DataFrame:
    """The counts that the rules use, for every whole text; null counts as empty.

    ``n_echoes`` counts words that are the same as the word before them.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, _SPACE)) > 0)
    counted = documents.select(
        "doc_id", "lang", "source",
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.length(_without(text, _SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("long").alias("n_symbols"),
        _held(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (F.length(text) - F.length(_without(text, _MARKS))).alias("n_marks"),
        (F.length(text) - F.length(_without(text, _CAPITALS))).alias("n_capitals"))
    echoes = F.size(F.filter("words", lambda word, i: word == F.get("words", i + 1)))
    return counted.select("*", F.size("words").cast("long").alias("n_words"), echoes.alias("n_echoes"),
                          repeated_words(F.col("words")).cast("long").alias("n_repeat_words")).drop("words")


def _distance(row: list[Column]) -> Column:
    """Squared Mahalanobis distance from centre m0.. under the covariance c00, c10, c11.. of the group.

    Solves L y = x - m for the Cholesky factor L, whose entries are columns too.
    """
    solved: list[Column] = []
    for i, x in enumerate(row):
        rest = x - F.col(f"m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    total = solved[0] * solved[0]
    for y in solved[1:]:
        total = total + y * y
    return total


def _with_factor(moments: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each group from its sums of values and products."""
    for i in range(len(VECTOR)):
        moments = moments.withColumn(f"m{i}", F.col(f"s{i}") / F.col("n"))
    for i in range(len(VECTOR)):
        for j in range(i + 1):
            entry = F.greatest(F.lit(0.0), F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) + FLOOR \
                if i == j else F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            for k in range(j):
                entry = entry - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(
                f"l{i}{j}", F.sqrt(F.greatest(entry, F.lit(FLOOR / 2))) if i == j else entry / F.col(f"l{j}{j}"))
    return moments.select("group", *[f"m{i}" for i in range(len(VECTOR))],
                          *[f"l{i}{j}" for i in range(len(VECTOR)) for j in range(i + 1)])


def _refined(vectors: DataFrame, distance: Column, estimate: DataFrame) -> DataFrame:
    """Centre and factor from the rows of each group that lie nearest under the estimate."""
    far = written(vectors.join(estimate, "group").select("group", *VECTOR, distance.alias("far")), "distances")
    near = written(far.groupBy("group").agg(F.percentile_approx("far", CORE, 10_000).alias("limit")), "limits")
    sums = [F.sum(x).alias(f"s{i}") for i, x in enumerate(VECTOR)]
    products = [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"p{i}{j}")
                for i in range(len(VECTOR)) for j in range(i + 1)]
    return written(_with_factor(far.join(near, "group").where("far <= limit").groupBy("group")
                                .agg(F.count("*").alias("n"), *sums, *products)), "estimates")


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` for every document.

    ``documents`` has doc_id, text, lang and source; a null language or source is a
    value of its own. Texts that fail the plain rules take no part in the estimates.
    Repeated rows are judged and counted like any other; an empty table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    letters = F.greatest("word_chars", F.lit(1))
    group = F.to_json(F.struct("lang", "source")).alias("group")
    rate = [F.log(letters / F.greatest("n_words", F.lit(1))),
            F.log1p(20 * F.col("n_marks") / letters), F.log1p(20 * F.col("n_capitals") / letters),
            F.log1p(5 * (F.col("n_repeat_words") + F.col("n_echoes") + 10 * F.col("n_dup_lines")) / (F.col("n_words") + 20))]
    stats = written(text_statistics(spread(documents)).select("*", failed.alias("base_failed"), group), "statistics")
    vectors = stats.select("*", *[x.alias(name) for x, name in zip(rate, VECTOR)])
    sound = written(vectors.where("not base_failed").select("group", *VECTOR), "vectors")

    row = [F.col(x) for x in VECTOR]
    middle = written(sound.groupBy("group").agg(
        *[F.percentile_approx(x, 0.5, 10_000).alias(f"m{i}") for i, x in enumerate(VECTOR)]), "medians")
    plain = (row[0] - F.col("m0")) ** 2
    for i in range(1, len(VECTOR)):
        plain = plain + (row[i] - F.col(f"m{i}")) ** 2
    estimate = _refined(sound, plain, middle)
    for _ in range(STEPS):
        estimate = _refined(sound, _distance(row), estimate)

    judged = vectors.join(estimate, "group", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), _distance(row)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"),
                         "distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on every document of the ``documents`` table."""
    return judge_quality(read_table(spark, folder, "documents"))
