"""Language of texts by a small convolutional network over bytes.

The network sees windows of 128 bytes (A-Z as a-z). Filters two, three and four
bytes wide slide over a window, the strongest answer of each filter is kept, and
a softmax over those answers gives the languages' probabilities. It is trained
with numpy on labelled texts. A text is cut into windows from end to end, and its
languages' probabilities are the means over all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import some_rows
from ledgerflow.llm.wordhash import text_blocks
from ledgerflow.sources.tables import read_table, spread

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts to learn from, at most about so many; windows taken from each.
TRAINING_TEXTS, TRAINING_WINDOWS = 3000, 6
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class ByteNetwork:
    """``filters[i][j]`` weighs byte j of a window of WIDTHS[i] bytes for every filter."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def answers(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each window, and where it was."""
        best, where = [], []
        for width, weights in zip(WIDTHS, self.filters):
            places = windows.shape[1] - width + 1
            total = weights[0].take(windows[:, :places], axis=0)
            for j in range(1, width):
                total += weights[j].take(windows[:, j:j + places], axis=0)
            at = total.argmax(1) if len(windows) <= 256 else None
            where.append(at)
            best.append(total.max(1))
        return np.hstack(best), where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(self.answers(windows)[0], 0) @ self.dense + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows, windows of each text); the last window of a text is filled up with spaces."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    starts = (np.cumsum(counts) - counts) * WINDOW
    out = np.full(int(counts.sum()) * WINDOW, 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(starts - offsets[:-1], lengths)] = _LOWER[data]
    return out.reshape(-1, WINDOW), counts


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str],
          steps: int = 700, batch: int = 128, rate: float = 0.02) -> ByteNetwork:
    """Fit the network by Adam on the cross-entropy of the windows' labels."""
    random = np.random.default_rng(1)
    net = ByteNetwork(languages, [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.dense, net.bias]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(windows), batch)
        x = windows[chosen]
        best, where = net.answers(x)
        active = np.maximum(best, 0)
        error = _softmax(active @ net.dense + net.bias)
        error[np.arange(batch), labels[chosen]] -= 1
        error /= batch
        back = (error @ net.dense.T) * (best > 0)
        slopes = []
        for i, (width, at) in enumerate(zip(WIDTHS, where)):
            slope = np.zeros_like(net.filters[i])
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            for j in range(width):
                np.add.at(slope[j], (np.take_along_axis(x, at + j, 1), np.arange(FILTERS)), own)
            slopes.append(slope)
        slopes += [active.T @ error, error.sum(0)]
        pace = rate * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def learn(labelled: DataFrame) -> ByteNetwork | None:
    """Train on (text, lang) rows, a bounded number; none without a labelled text."""
    rows = labelled.toPandas()
    rows = rows[rows["text"].str.strip().astype(bool)].sort_values(["lang", "text"])
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    random = np.random.default_rng(2)
    windows, labels = [], []
    for text, lang in zip(rows["text"], rows["lang"]):
        data = np.frombuffer(text.encode(), np.uint8)
        own, _ = cut(data, np.array([0, len(data)]))
        own = own[random.permutation(len(own))[:TRAINING_WINDOWS]]
        windows.append(own)
        labels += [languages.index(lang)] * len(own)
    return train(np.vstack(windows), np.array(labels), languages)


def predict_languages(documents: DataFrame, learn_from: Column, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """The documents' doc_id with ``lang_pred`` and ``score``, the mean probability of that language.

    The network learns from ``text`` and ``lang`` of rows that ``learn_from``
    selects, a sample of about ``training_texts``. A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing is labelled.
    """
    labelled = documents.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    net = learn(some_rows(labelled, "doc_id", training_texts).select("text", "lang"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for _, data, offsets in text_blocks(batch.column("text")):
                windows, counts = cut(data, offsets)
                parts = [net.probabilities(windows[i:i + 4096]) for i in range(0, len(windows), 4096)]
                sums = np.vstack([np.zeros((1, len(net.languages))), *parts]).cumsum(0)
                ends = np.cumsum(counts)
                means = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)[:, None]
                names += [net.languages[i] for i in means.argmax(1)]
                scores += means.max(1).clip(0, 1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lettered"), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], ["doc_id", "lettered", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    texts = spread(documents.select("doc_id", "text")).select("doc_id", lettered, "text")
    if net is None:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (texts.mapInArrow(predicted, "doc_id long, lettered boolean, lang_pred string, score double")
            .select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                    F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the ``documents`` table; a third of the documents, by a checksum of the id, is held out."""
    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % 3 == 1

    found = predict_languages(read_table(spark, folder, "documents"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
