"""Log-probabilities of texts under a word-pair model of the corpus.

The probability of a word after another mixes three estimates: how often the pair
occurs among the pairs with that first word, how often the word occurs at all, and an
equal share for every word. Which estimate to trust depends on how well the first word
is known, so words are put into buckets by how often they occur, and each bucket has
its own weights. Expectation-maximisation learns them from part of the training texts,
held out while the pairs of the others are counted.

Only the commonest words have a place of their own in pairs (``VOCABULARY``); all
others share one place. A rare word then has the probability of that place times the
word's share among the rare words, so every word counts by its own exact frequency.

The work takes two readings of the texts: one counts words, one lists pairs. Pairs are
dealt by their two words to buckets that fit into a task. Pairs of two very common
words, which may occur in every text, stay where they are and only their counts travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written
from ledgerflow.llm.wordhash import mixed, text_blocks, word_hashes
from ledgerflow.sources.tables import read_table, spread

#: Words with a place of their own in pairs, at most; this bounds what is sent to every executor.
VOCABULARY = 1 << 20
#: Words so common that their pairs are counted without moving them.
COMMON = 1 << 10
#: Bytes of text whose pairs share a bucket, about; a task holds the pairs of one bucket at a time.
BUCKET_BYTES = 24 << 20
#: Words that a task gathers before it passes them on.
GATHERED = 1 << 21
#: One in so many training texts is held out to learn the weights.
HELD_OUT = 10

_END = np.uint64(0x2545F4914F6CDD1D)
_STAYS = -1
_PAIR = np.dtype([("first", "<i4"), ("second", "<i4"), ("text", "<i4"), ("part", "u1")])
_TEST, _COUNTED, _WEIGHED = 0, 1, 2


class Words(NamedTuple):
    """The model's words, by place: 0 is that of all rare words, 1 that of the commonest."""

    hashes: np.ndarray  # rising, with the place of each in ``places``
    places: np.ndarray
    counted: np.ndarray  # occurrences in texts whose pairs are counted
    total: np.ndarray  # occurrences in all training texts

    def place(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.places[at], 0).astype(np.int32)


def _tokens(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes with an end after each text, number of them in each text) for blocks of rows."""
    for row, data, offsets in text_blocks(text):
        words, counts = word_hashes(data, offsets)
        yield row, np.insert(words, np.cumsum(counts), _END), counts + 1


def _summed(keys: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, which of them each entry has, their number in counted texts, that in held-out ones)."""
    distinct, which = np.unique(keys, return_inverse=True)
    counts = [np.bincount(which[part == p], minlength=len(distinct)) for p in (_COUNTED, _WEIGHED)]
    return distinct, which, *counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counts() -> pa.RecordBatch:
        words, _, counted, weighed = _summed(*(np.concatenate(c) for c in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (words.view(np.int64), counted, weighed)],
                                          ["word", "counted", "weighed"])

    for batch in batches:
        parts = np.asarray(batch.column("part"))
        for row, words, lengths in _tokens(batch.column("text")):
            part = np.repeat(parts[row:row + len(lengths)], lengths)
            held.append((words[part != _TEST], part[part != _TEST]))
            if sum(len(w) for w, _ in held) >= GATHERED:
                yield counts()
                held = []
    if held:
        yield counts()


def _pack(pairs: np.ndarray) -> bytes:
    """Pairs as bytes, equal places of the numbers side by side, which compresses well."""
    return pa.Codec("zstd").compress(pairs.view(np.uint8).reshape(-1, _PAIR.itemsize).T.tobytes()).to_pybytes()


def _unpack(packed: bytes, n: int) -> np.ndarray:
    flat = np.frombuffer(pa.Codec("zstd").decompress(packed, n * _PAIR.itemsize), np.uint8)
    return np.ascontiguousarray(flat.reshape(_PAIR.itemsize, n).T).view(_PAIR).ravel()


def _list_pairs(shared, buckets: int) -> Callable:
    """A mapInArrow function: one row for every text, and rows of packed pairs.

    A text's row has its tokens, those of common words that training texts hold, the sum
    of log10(count + 0.5) over the tokens that aren't rare, and the hashes of the rare ones.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        logs = np.log10(words.total + 0.5)
        end = words.place(np.array([_END]))

        def rows(columns: dict) -> pa.RecordBatch:
            n = len(columns["pairs" if "pairs" in columns else "row"])
            return pa.RecordBatch.from_arrays(
                [columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        held: list[np.ndarray] = []
        first_row = None

        def dealt() -> pa.RecordBatch:
            pairs = np.concatenate(held)
            key = pairs["first"].astype(np.uint64) << np.uint64(32) | pairs["second"].astype(np.uint64)
            bucket = (mixed(key) % np.uint64(buckets)).astype(np.int32)
            bucket[(pairs["first"] <= COMMON) & (pairs["second"] <= COMMON)] = _STAYS
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            groups = np.split(pairs[order], starts[1:])
            return rows({"first_row": pa.array([first_row] * len(groups), pa.int64()), "bucket": pa.array(names),
                         "n_pairs": pa.array([len(g) for g in groups], pa.int32()),
                         "pairs": pa.array([_pack(g) for g in groups], pa.binary())})

        for batch in batches:
            schema = pa.schema([("row", pa.int64()), ("doc_id", batch.column("doc_id").type), ("part", pa.int32()),
                                ("n_tokens", pa.int64()), ("known", pa.int64()), ("logs", pa.float64()),
                                ("rare", pa.list_(pa.int64())), ("first_row", pa.int64()), ("bucket", pa.int32()),
                                ("n_pairs", pa.int32()), ("pairs", pa.binary())])
            parts, ids = np.asarray(batch.column("part")), np.asarray(batch.column("row"))
            for row, tokens, lengths in _tokens(batch.column("text")):
                own = slice(row, row + len(lengths))
                place = words.place(tokens)
                starts = np.cumsum(lengths) - lengths
                rare = place == 0
                n_rare = np.add.reduceat(rare, starts, dtype=np.int64)
                yield rows({"row": pa.array(ids[own]), "doc_id": batch.column("doc_id").slice(row, len(lengths)),
                            "part": pa.array(parts[own]), "n_tokens": pa.array(lengths), "known": pa.array(lengths - n_rare),
                            "logs": pa.array(np.add.reduceat(np.where(rare, 0.0, logs[place]), starts)),
                            "rare": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()),
                                                             pa.array(tokens[rare].view(np.int64)))})
                first_row = ids[row] if first_row is None else first_row
                pairs = np.empty(len(tokens), _PAIR)
                # The end of the text before, or of none, stands before a text's first word.
                pairs["first"], pairs["second"] = np.append(end, place[:-1]), place
                pairs["text"] = np.repeat(ids[own] - first_row, lengths)
                pairs["part"] = np.repeat(parts[own], lengths)
                held.append(pairs)
                if sum(map(len, held)) >= GATHERED:
                    yield dealt()
                    held, first_row = [], None
        if held:
            yield dealt()

    return listed


def _gathered(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key of first and second word, text, part) of all pairs in the table's rows."""
    pairs = np.concatenate([_unpack(packed, n) for n, packed in
                            zip(table.column("n_pairs").to_pylist(), table.column("pairs").to_pylist())])
    return pairs["first"].astype(np.int64) << 32 | pairs["second"], pairs["text"], pairs["part"]


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for words never seen, then one bucket for each doubling of the count."""
    return np.frexp(np.asarray(count, float))[1].astype(np.int64)


def estimates(keys: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many times likelier than an equal share each pair's second word is: after the first, and anywhere."""
    first, second = keys >> 32, keys & 0xFFFFFFFF
    after = pairs / np.maximum(counts[first], 1)
    return after * len(counts), counts[second] / max(counts.sum(), 1) * len(counts)


_CASES = "context int, after_step int, anywhere_step int, n long, after double, anywhere double"


def _cases(keys: np.ndarray, counted: np.ndarray, weighed: np.ndarray, words: Words) -> pa.RecordBatch:
    """The held-out pairs, those with nearly the same two estimates (within an eighth) counted together."""
    seen = weighed > 0
    keys, counted, weighed = keys[seen], counted[seen], weighed[seen]
    after, anywhere = estimates(keys, counted, words.counted)
    steps = [np.where(e > 0, np.floor(8 * np.log(np.maximum(e, 1e-300))), -10_000).astype(np.int32) for e in (after, anywhere)]
    context = context_bucket(words.counted[keys >> 32])
    cases, which = np.unique(np.stack([context, *steps]), axis=1, return_inverse=True)
    which = which.ravel()
    sums = [np.bincount(which, weighed * e, cases.shape[1]) for e in (1.0, after, anywhere)]
    return pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int32)) for c in cases), pa.array(sums[0].astype(np.int64)),
                                       *map(pa.array, sums[1:])],
                                      ["context", "after_step", "anywhere_step", "n", "after", "anywhere"])


def learn_weights(context: np.ndarray, n: np.ndarray, after: np.ndarray, anywhere: np.ndarray,
                  steps: int = 200) -> np.ndarray:
    """For every context bucket the weights of the estimates after, anywhere and equal share.

    Each is the likeliest mixture of the bucket's held-out pairs. A bucket without any takes
    the weights of the one below; the lowest then starts from equal weights.
    """
    weights = np.full((65, 3), 1 / 3)
    for bucket in range(65):
        own = context == bucket
        if not own.any():
            weights[bucket] = weights[bucket - 1] if bucket else weights[0]
            continue
        shares = np.stack([after[own], anywhere[own], np.ones(own.sum())], axis=1)
        for _ in range(steps):
            blame = shares * weights[bucket]
            blame *= (n[own] / blame.sum(axis=1))[:, None]
            weights[bucket] = blame.sum(axis=0) / n[own].sum()
    return weights


def pair_logs(keys: np.ndarray, pairs: np.ndarray, words: Words, weights: np.ndarray) -> np.ndarray:
    """log10 of the probability of each pair's second word after its first."""
    after, anywhere = estimates(keys, pairs, words.total)
    mix = weights[context_bucket(words.total[keys >> 32])]
    likelihood = mix[:, 0] * after + mix[:, 1] * anywhere + mix[:, 2]
    return np.log10(np.maximum(likelihood, 1e-300) / len(words.total))


def _text_sums(table: pa.Table | pa.RecordBatch, texts: np.ndarray, logs: np.ndarray) -> pa.RecordBatch:
    """For each row of packed pairs the sums of its texts, in one list: as many rows leave a task as came."""
    ends = np.cumsum(table.column("n_pairs").to_pylist())[:-1]
    sums = [np.bincount(t, v) for t, v in zip(np.split(texts, ends), np.split(logs, ends))]
    return pa.RecordBatch.from_arrays([pa.array(table.column("first_row").to_pylist(), pa.int64()),
                                       pa.array(sums, pa.list_(pa.float64()))], ["first_row", "sums"])


def _added(table: pa.Table) -> pa.Table:
    """(row, score) of the texts gathered together, from the lists of their sums."""
    lists = [np.asarray(s.values) for s in table.column("sums")]
    scores = np.zeros(max(map(len, lists)))
    for sums in lists:
        scores[:len(sums)] += sums
    return pa.table({"row": table.column("first_row")[0].as_py() + np.arange(len(scores)), "score": scores})


def _vocabulary(counts: DataFrame) -> tuple[Words, dict[str, int], dict[str, int]]:
    """The model's words, and how many tokens and types (distinct words) there are: in all, and of rare words."""
    total = F.col("counted") + F.col("weighed")
    # Words by the number of binary digits of their count: few rows, whatever the corpus.
    sizes = (counts.groupBy(F.length(F.bin(total)).alias("digits"))
             .agg(F.count("*").alias("types"), F.sum(total).alias("tokens"), F.sum("counted").alias("counted"))
             .toArrow().to_pylist())
    room, least = VOCABULARY - 1, 64
    for size in sorted(sizes, key=lambda s: -s["digits"]):
        room -= size["types"]
        if room < 0:
            break
        least = size["digits"]
    rare = [s for s in sizes if s["digits"] < least]

    def summed(rows: list[dict]) -> dict[str, int]:
        return {name: sum(r[name] for r in rows) for name in ("types", "tokens", "counted")}

    chosen = counts.where(F.length(F.bin(total)) >= least).toArrow()
    hashes = np.asarray(chosen["word"]).astype(np.int64).view(np.uint64)
    counted, weighed = (np.asarray(chosen[c]).astype(np.int64) for c in ("counted", "weighed"))
    ranked = np.lexsort((hashes, -(counted + weighed)))
    hashes, counted, total = hashes[ranked], counted[ranked], (counted + weighed)[ranked]
    order = np.argsort(hashes)
    # One hash more, of place 0, so that there is always one to compare with.
    words = Words(np.append(hashes[order], np.uint64(2**64 - 1)), np.append(order + 1, 0).astype(np.int32),
                  np.append(summed(rare)["counted"], counted), np.append(summed(rare)["tokens"], total))
    return words, summed(sizes), summed(rare)


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score) for every row; other columns are dropped.

    The model learns from the texts for which ``learn`` is true. Tokens are the words of a
    text, A-Z as a-z, and one end; a null text has only the end. ``n_known`` counts the tokens
    that occur in training texts, of which there are ``train_tokens``. ``base_score`` is the
    log10 probability of the tokens by smoothed word counts, ``score`` that by word pairs.
    Rows that repeat an id are scored each on their own. Without training texts every word
    is as likely as any other.
    """
    spark = documents.sparkSession
    held_out = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("weights")), F.lit(HELD_OUT)) == 0
    part = F.when(~F.coalesce(learn, F.lit(False)), _TEST).when(held_out, _WEIGHED).otherwise(_COUNTED)
    texts = spread(documents.select("doc_id", part.cast("int").alias("part"), F.coalesce("text", F.lit("")).alias("text")))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = written(texts.select("part", "text").mapInArrow(_count_words, "word long, counted long, weighed long")
                     .groupBy("word").agg(F.sum("counted").alias("counted"), F.sum("weighed").alias("weighed")), "words")
    words, everything, rare = _vocabulary(counts)
    shared = spark.sparkContext.broadcast(words)
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    listed = written(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _list_pairs(shared, 1 + size // BUCKET_BYTES),
        f"row long, doc_id {doc_id}, part int, n_tokens long, known long, logs double, rare array<long>, "
        "first_row long, bucket int, n_pairs int, pairs binary"), "pairs")
    pairs = listed.where("pairs is not null").select("first_row", "bucket", "n_pairs", "pairs")
    staying, moving = pairs.where(F.col("bucket") == _STAYS), pairs.where(F.col("bucket") != _STAYS).groupBy("bucket")

    def common_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, _, parts = _gathered(batch)
                distinct, _, counted, weighed = _summed(keys, parts)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (distinct, counted, weighed)],
                                                 ["pair", "counted", "weighed"])

    common = (staying.mapInArrow(common_counts, "pair long, counted long, weighed long").groupBy("pair")
              .agg(F.sum("counted").alias("counted"), F.sum("weighed").alias("weighed")).orderBy("pair").toArrow())
    common_pairs, counted, weighed = (np.asarray(c).astype(np.int64) for c in common.columns)

    def bucket_cases(table: pa.Table) -> pa.Table:
        keys, _, parts = _gathered(table)
        distinct, _, counted, weighed = _summed(keys, parts)
        return pa.Table.from_batches([_cases(distinct, counted, weighed, shared.value)])

    steps = ["context", "after_step", "anywhere_step"]
    cases = (moving.applyInArrow(bucket_cases, _CASES).groupBy(*steps)
             .agg(*[F.sum(c).alias(c) for c in ("n", "after", "anywhere")]).toArrow())
    cases = pa.concat_tables([cases.cast(_cases(common_pairs, counted, weighed, words).schema),
                              pa.Table.from_batches([_cases(common_pairs, counted, weighed, words)])])
    context, _, _, n, after, anywhere = (np.asarray(c) for c in cases.columns)
    weights = learn_weights(context, n, after / np.maximum(n, 1), anywhere / np.maximum(n, 1))
    common_logs = spark.sparkContext.broadcast(
        (common_pairs, pair_logs(common_pairs, counted + weighed, words, weights)))

    def common_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = common_logs.value
        for batch in batches:
            if batch.num_rows:
                keys, texts, _ = _gathered(batch)
                yield _text_sums(batch, texts, logs[np.searchsorted(known, keys)])

    def bucket_sums(table: pa.Table) -> pa.Table:
        keys, texts, parts = _gathered(table)
        distinct, which, counted, weighed = _summed(keys, parts)
        logs = pair_logs(distinct, counted + weighed, shared.value, weights)
        return pa.Table.from_batches([_text_sums(table, texts, logs[which])])

    sums = (staying.mapInArrow(common_sums, "first_row long, sums array<double>")
            .unionByName(moving.applyInArrow(bucket_sums, "first_row long, sums array<double>"))
            .groupBy("first_row").applyInArrow(_added, "row long, score double"))
    scored = listed.where("row is not null").drop("first_row", "bucket", "n_pairs", "pairs")
    count = F.coalesce(F.col("counted") + F.col("weighed"), F.lit(0))
    rare_sums = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
                 .groupBy("row").agg(F.count("*").alias("n_rare"), F.count_if(count > 0).alias("known_rare"),
                                     F.sum(F.log10(count + 0.5)).alias("rare_logs")))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    smoothed = [np.log10(c["tokens"] + 0.5 * (c["types"] + 1)).item() for c in (everything, rare)]
    return (scored.join(rare_sums, "row", "left").join(sums, "row").select(
        "doc_id", (F.col("part") != _TEST).alias("learnt"), "n_tokens",
        (F.col("known") + F.coalesce("known_rare", F.lit(0))).alias("n_known"),
        F.lit(everything["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * smoothed[0]).alias("base_score"),
        (F.col("score") + rare_logs - F.coalesce("n_rare", F.lit(0)) * smoothed[1]).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table by a model of four fifths of it, chosen by a checksum of the id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return score_texts(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
