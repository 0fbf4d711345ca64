"""Severity of toxic texts by cumulative-link ordinal regression.

A text's features are its distinct words and the distinct first four bytes of its
words (A-Z as a-z). One weight vector serves all grades: the chance that a text is
graded above k is sigmoid(score - threshold[k]), with ordered thresholds. The
expected severity is the sum of these chances, from 0 (clean) to 3.

Labels only say toxic or not. Toxic training texts are graded 1 to 3 by thirds of
how many different features they have that occur in toxic texts almost alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import some_rows
from ledgerflow.llm.wordhash import shingle_sets, text_blocks, word_hashes
from ledgerflow.sources.tables import read_table, spread

START_BYTES = 4
GRADES = 3
#: Labelled texts to learn from, at most about so many.
TRAINING_TEXTS = 5000
#: Characters of each that are looked at in training, which bounds what the driver holds; scoring reads whole texts.
TRAINING_CHARACTERS = 20_000
#: Evidence that a feature must give to get a weight (chi-squared, one degree of freedom), and texts that have it.
MIN_EVIDENCE, MIN_TEXTS = 25.0, 5
#: Pull of the weights towards zero.
PENALTY = 0.03


@dataclass
class SeverityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """(texts, grades) chances of a grade above 0, 1 and 2."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature hash) of all words and word starts, repeats included."""
    words, counts, starts = word_hashes(data, offsets, START_BYTES)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.tile(text, 2), np.concatenate([words, starts])


def fit(texts: np.ndarray, features: np.ndarray, toxic: np.ndarray, steps: int = 400) -> SeverityModel:
    """Fit to distinct (text, feature) pairs and the texts' labels by Adam on the likelihood."""
    names, column = np.unique(features, return_inverse=True)
    total, n = np.bincount(column), len(toxic)
    bad = np.bincount(column, toxic[texts], len(names))
    share = toxic.mean()
    evidence = (bad - total * share) ** 2 / np.maximum(total * share * (1 - share) * (1 - total / (n + 1)), 1e-9)
    used = (evidence >= MIN_EVIDENCE) & (total >= MIN_TEXTS)
    marks = used & (bad >= 0.9 * total)
    weight = np.bincount(texts, marks[column], n)
    grade = np.zeros(n, int)
    cuts = np.quantile(weight[toxic > 0], np.arange(1, GRADES) / GRADES)
    grade[toxic > 0] = 1 + np.searchsorted(cuts, weight[toxic > 0], "right")

    kept = used[column]
    texts, column = texts[kept], (np.cumsum(used) - 1)[column[kept]]
    size = int(used.sum())
    # One vector: the weights, the first threshold, the logarithms of the gaps to the next ones.
    x = np.concatenate([np.zeros(size), [np.log(1 / share - 1)], np.zeros(GRADES - 1)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.exp(x[size + 1:])
        above = _sigmoid(np.bincount(texts, x[:size][column], n)[:, None] - _thresholds(x, size))
        sides = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        chance = np.maximum(sides[np.arange(n), grade] - sides[np.arange(n), grade + 1], 1e-9)
        bound = above * (1 - above) / chance[:, None]
        level = np.arange(GRADES)
        slope = np.where(grade[:, None] == level + 1, bound, np.where(grade[:, None] == level, -bound, 0))
        tails = -slope.sum(0)[::-1].cumsum()[::-1]
        gain = np.concatenate([np.bincount(column, slope.sum(1)[texts], size) - PENALTY * x[:size],
                               tails[:1], tails[1:] * gaps])
        mean += 0.1 * (gain - mean)
        square += 0.01 * (gain * gain - square)
        x += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return SeverityModel(names[used], x[:size], _thresholds(x, size))


def _thresholds(x: np.ndarray, size: int) -> np.ndarray:
    return x[size] + np.concatenate([[0.0], np.exp(x[size + 1:]).cumsum()])


def learn(labelled: DataFrame) -> SeverityModel | None:
    """Fit to (text, toxic) rows, a bounded number; none unless both labels occur.

    Of texts that share their smallest hash of four words only one counts, as near
    copies would make every word of theirs look like evidence.
    """
    rows = labelled.toPandas().sort_values(["toxic", "text"])
    rows["run"] = [int(s[0]) if len(s) else 0 for s in shingle_sets(pa.array(rows["text"], pa.large_string()))]
    rows = rows.drop_duplicates(["run", "toxic"])
    toxic = rows["toxic"].to_numpy(float)
    if not len(toxic) or toxic.min() == toxic.max():
        return None
    pairs = []
    for row, data, offsets in text_blocks(pa.array(rows["text"], pa.large_string())):
        text, feature = text_features(data, offsets)
        pairs.append(np.unique(np.rec.fromarrays([text + row, feature], names="text,feature")))
    pairs = np.concatenate(pairs)
    return fit(pairs["text"], pairs["feature"], toxic)


def score_toxicity(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """(doc_id, severity, kept) for every document; ``kept`` is false if a toxic grade is likelier than none.

    ``labels`` has (doc_id, toxic), of which about ``training_texts`` are used. A null
    text counts as empty. Without labels of both kinds, or with too few for any word to
    give evidence, nothing is toxic. Rows that repeat an id are judged each by its own text.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = some_rows(usable, "doc_id", training_texts)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", F.left("text", F.lit(TRAINING_CHARACTERS)).alias("text"))
    model = learn(texts.join(chosen, "doc_id").select("text", "toxic"))
    if model is None or not len(model.features):
        return documents.select("doc_id", F.lit(0.0).alias("severity"), F.lit(True).alias("kept"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity, kept = [np.zeros(0)], [np.zeros(0, bool)]
            for _, data, offsets in text_blocks(batch.column("text")):
                text, feature = text_features(data, offsets)
                at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
                hit = model.features[at] == feature
                pairs = np.unique(text[hit] * len(model.features) + at[hit])
                score = np.bincount(pairs // len(model.features), model.weights[pairs % len(model.features)],
                                    len(offsets) - 1)
                chances = model.severity(score)
                severity.append(chances.sum(1))
                kept.append(chances[:, 0] < 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(severity)), pa.array(np.concatenate(kept))],
                ["doc_id", "severity", "kept"])

    return spread(documents.select("doc_id", "text")).mapInArrow(
        scored, "doc_id long, severity double, kept boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document of the ``documents`` table, learnt from ``labels``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
