"""Token counts of texts through a cache keyed by content and tokenizer.

A text is known by the SHA-256 of its content (null counts as empty), a tokenizer
by the SHA-256 of its file. Texts are looked up in a table of stored counts; only
distinct texts that it lacks are encoded, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written
from ledgerflow.session import new_run_dir, path_exists
from ledgerflow.sources.tables import read_table, spread

CACHE_COLUMNS = "tokenizer string, content binary, n_tokens long"
#: Texts encoded at once, and their characters: bounds a task's memory.
BATCH_TEXTS, BATCH_CHARACTERS = 64, 200_000
#: Digests that are sent whole to every executor, about 100 MB there.
BROADCAST_CONTENTS = 1_000_000


#: Pieces of text whose counts a Python process keeps, and their greatest length.
KEPT_PIECES, KEPT_CHARACTERS = 500_000, 64
#: A single space between two other characters begins a piece.
_PIECE = re.compile(r"(?<=\S)(?= \S)")
#: Letters of Latin, Greek, Cyrillic, kana and Han in every version of Unicode that a tokenizer may be built with.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԧぁ-ゖァ-ヺ一-龥"
_PLAIN = re.compile(rf"[ \n!-~{_LETTERS}]+")
#: Byte-level splitting of text in those characters.
_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")


def adds_up(description: dict) -> bool:
    """Whether a tokenizer always begins a new token at a single space between two other characters.

    Then the counts of the pieces between such places add up to that of the text. That holds
    for byte-level splitting without a normaliser, if no added token has or takes in a space.
    """
    split = description.get("pre_tokenizer") or {}
    return (description.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in description["added_tokens"]))


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + i) for i in range(256))
    return {byte: chr(byte) if byte in prints else next(others) for byte in range(256)}


class PartCounts(dict):
    """Token counts of strings, with those in common characters split here and given to the tokenizer's model at once.

    That spares a whole encoding with offsets for each short string. ``encode`` counts the
    others, and those that hold an added token. The dictionary keeps the counts of parts.
    """

    def __init__(self, tokenizer, added: list[str], encode, limit: int = KEPT_PIECES):
        super().__init__()
        self.tokens, self.encode, self.limit = tokenizer.model.tokenize, encode, limit
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.characters = byte_characters()

    def __missing__(self, part: str) -> int:
        n = len(self.tokens(part.encode().decode("latin-1").translate(self.characters)))
        if len(part) <= KEPT_CHARACTERS:
            self[part] = n
        return n

    def __call__(self, texts: list[str]) -> list[int]:
        if len(self) > self.limit:
            self.clear()
        plain, added, part = _PLAIN.fullmatch, self.added.search, self.__getitem__
        counts = [sum(map(part, _PARTS.findall(t))) if plain(t) and not added(t) else None for t in texts]
        others = iter(self.encode([t for t, n in zip(texts, counts) if n is None]))
        return [next(others) if n is None else n for n in counts]


class PieceCounts:
    """Token counts of texts as sums over their pieces, of which each is encoded once while it is remembered.

    A piece that begins with its space is known by what follows; one without, such as a text's
    first, by itself after a space. So words are looked up just as ``split`` gives them.
    """

    def __init__(self, count, limit: int = KEPT_PIECES):
        self.count, self.limit, self.known = count, limit, {}

    @staticmethod
    def _words(text: str) -> list[str]:
        """The text split at every space, which is right unless white space stands next to one."""
        inner = text.rstrip(" \n\r\t")
        words = inner.split(" ")
        words[0] = " " + words[0]
        if len(inner) < len(text):
            words.append(" " + text[len(inner):])
        return words

    @staticmethod
    def _pieces(text: str) -> list[str]:
        first, *others = _PIECE.split(text)
        return [" " + first, *(piece[1:] for piece in others)]

    def __call__(self, texts: list[str]) -> list[int]:
        split = [self._words(text) for text in texts]
        if len(self.known) > self.limit:
            self.known = {}
        new = set().union(*split).difference(self.known)
        unsure = {w for w in new if w[:1] != " " and w.strip() != w or not w or w[-1].isspace()}
        if unsure:
            split = [words if unsure.isdisjoint(words) else self._pieces(text) for words, text in zip(split, texts)]
            new = set().union(*split).difference(self.known)
        new = list(new)
        self.known.update(zip(new, self.count([w[1:] if w[:1] == " " else " " + w for w in new])))
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > KEPT_CHARACTERS or word in unsure:
                del self.known[word]
        return counts


@cache
def _tokenizer(path: str):
    """The tokenizer of a file, loaded once in each Python process."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    def count(texts: list[str]) -> list[int]:
        return [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    description = json.loads(model.to_str())
    if not adds_up(description):
        return count
    return PieceCounts(PartCounts(model, [t["content"] for t in description["added_tokens"]], count))


def _encoder(path: str):
    """A mapInArrow function that replaces the text column by its number of tokens."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _tokenizer(path)
        for batch in batches:
            counts: list[int] = []
            held: list[str] = []
            size = 0
            for value in batch.column("text"):
                held.append(value.as_py())
                size += len(held[-1])
                if len(held) >= BATCH_TEXTS or size >= BATCH_CHARACTERS:
                    counts += count(held)
                    held, size = [], 0
            counts += count(held) if held else []
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())],
                                             ["content", "n_tokens"])
    return encoded


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str,
                 columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The given columns, n_bytes and n_tokens for every document.

    ``tokenizer_path`` is a .json or .model file that every executor can read;
    ``cache_path`` is the folder of the stored counts, made on first use. Only one
    job may append to a cache at a time; should two do so, counts repeat and are
    still read once.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.file_digest(file, "sha256").hexdigest()
    text = F.coalesce("text", F.lit(""))
    digests = written(spread(documents.select(*columns, "text")).select(
        *columns, F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(text, 256)).alias("content")), "digests")

    def stored() -> DataFrame:
        table = (spark.read.schema(CACHE_COLUMNS).parquet(cache_path) if path_exists(spark, cache_path)
                 else spark.createDataFrame([], CACHE_COLUMNS))
        return table.where(F.col("tokenizer") == version).select("content", "n_tokens")

    missing = written(digests.select("content").distinct().join(stored(), "content", "left_anti"), "misses")
    texts = documents.select(F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))
    if missing.count() <= BROADCAST_CONTENTS:
        # Texts with stored counts then stay where they are.
        texts = texts.join(F.broadcast(missing), "content", "left_semi")
    texts = (texts.groupBy("content").agg(F.first("text").alias("text")).join(missing, "content", "left_semi")
             .select("content", "text"))
    (texts.mapInArrow(_encoder(tokenizer_path), "content binary, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_path))
    counts = written(stored().groupBy("content").agg(F.min("n_tokens").alias("n_tokens")), "counts")
    return digests.join(counts, "content").select(*columns, "n_bytes", "n_tokens")


def new_counts(documents: DataFrame, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``count_tokens`` with a cache of this run's own.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents, path, new_run_dir(documents.sparkSession, "token-cache"), columns)


def document_tokens(spark: SparkSession, folder: str, context: int = 1024) -> DataFrame:
    """Tokens of every document of the ``documents`` table."""
    return new_counts(read_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > context)
