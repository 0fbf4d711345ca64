"""Documents rearranged so that a model learns to fill in a missing middle.

A text is a row of units: runs of the letters A-Z and a-z, and every other
character by itself. Two drawn cuts between units part it into prefix, middle and
suffix, which are written in another order behind markers.

Units are counted chunk by chunk. A rolling hash ends a chunk wherever the last 32
bytes say so, hence passages that texts share fall into the same chunks. A worker
keeps what it found out about a chunk under the chunk's bytes: how many units and
characters it has, and whether it opens or ends with a letter. Those summaries add
up to the units of the text, and only the chunks that hold a cut are read again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.wordhash import text_blocks
from ledgerflow.sources.tables import read_table, spread

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A unit in UTF-8: letters, or the first byte of another character.
UNIT = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xBF]")
#: One in so many places ends a chunk.
CHUNK_BYTES = 512
#: Bytes of chunks that a worker remembers before it starts over.
CACHE_BYTES = 64 << 20

_GEAR = np.random.default_rng(20240601).integers(0, 2**32, 256, dtype=np.uint32)
_WINDOW = 32


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin in the UTF-8 texts between the offsets; a text's bytes alone decide on its chunks."""
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        wider = rolling.copy()
        wider[width:] += rolling[:-width] << np.uint32(width)
        rolling = wider
    starts = np.flatnonzero(rolling < np.uint32(2**32 // CHUNK_BYTES)) + 1
    starts = starts[starts < len(data)]
    starts = starts[(data[starts] & 0xC0) != 0x80]
    into_text = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
    return np.union1d(starts[into_text >= _WINDOW], offsets[:-1])


class Summaries:
    """(units, characters, opens with a letter, ends with one) of chunks, remembered by their bytes."""

    def __init__(self, limit: int = CACHE_BYTES):
        self.limit, self.size, self.known = limit, 0, {}

    def of(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            found = (len(UNIT.findall(chunk)), len(chunk.decode()), chunk[:1].isalpha(), chunk[-1:].isalpha())
            if self.size > self.limit:
                self.known, self.size = {}, 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


_summaries = Summaries()


def cut(chunks: list[bytes], draws: tuple[int, int], summaries: Summaries) -> tuple[int, int, int]:
    """(units, characters before the first cut, characters before the second) of the text that the chunks make up.

    A draw's remainder by one more than the number of units tells after how many units to cut.
    """
    found = [summaries.of(c) for c in chunks]
    # A run of letters that goes on from the chunk before counts there.
    joined = [i > 0 and found[i - 1][3] and opens for i, (_, _, opens, _) in enumerate(found)]
    units = list(accumulate((f[0] - j for f, j in zip(found, joined)), initial=0))
    characters = list(accumulate((f[1] for f in found), initial=0))

    def place(unit: int) -> int:
        if unit == units[-1]:
            return characters[-1]
        i = bisect_right(units, unit) - 1
        start = next(islice(UNIT.finditer(chunks[i]), unit - units[i] + joined[i], None)).start()
        return characters[i] + len(chunks[i][:start].decode())

    first, second = sorted(draw % (units[-1] + 1) for draw in draws)
    return units[-1], place(first), place(second)


def _cut_texts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    draws = list(zip(first.to_pylist(), second.to_pylist()))
    out = []
    for row, data, offsets in text_blocks(text):
        starts = chunk_starts(data, offsets)
        raw, ends = data.tobytes(), np.append(starts[1:], len(data)).tolist()
        chunks = [raw[a:b] for a, b in zip(starts.tolist(), ends)]
        bounds = np.searchsorted(starts, offsets).tolist()
        for i in range(len(offsets) - 1):
            own = chunks[bounds[i]:bounds[i + 1]] if offsets[i] < offsets[i + 1] else []
            out.append(cut(own, draws[row + i], _summaries))
    columns = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])


def rearrange(documents: DataFrame, seed: int = 1, infill_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, text, n, form, prefix_chars, middle_chars, output) for every row; other columns are dropped.

    ``n`` counts the units. ``infill_percent`` of the texts are rearranged: in form ``psm``
    as prefix, suffix and middle, or for ``suffix_first_percent`` of them in form ``spm`` as
    suffix, prefix and middle. The rest stay ``plain``, as do empty texts and texts that hold
    a marker; their lengths are null. The seed and the id settle all draws, so rows that
    repeat an id and its text come out alike. A null text counts as empty, a null id as ''.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = spread(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).withColumn("digest", digest)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    units = F.arrow_udf(_cut_texts, "n long, first long, second long")
    plain = (F.col("text") == "") | (draws[2] % 100 >= infill_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains("text", F.lit(marker))
    cuts = drawn.select("doc_id", "text", units("text", draws[0], draws[1]).alias("cuts"),
                        F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm")
                        .otherwise("psm").alias("form"))
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return cuts.select("doc_id", "text", F.col("cuts.n").alias("n"), "form",
                       F.when(moved, F.col("cuts.first")).alias("prefix_chars"),
                       F.when(moved, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
                       output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``: no text with a marker is, so each marker stands there once."""
    second = F.when(form == "psm", F.instr(output, SUFFIX)).otherwise(F.instr(output, PREFIX))
    third = F.instr(output, MIDDLE)
    size = len(PREFIX)
    ahead = F.substring(output, F.lit(size + 1), second - size - 1)
    behind = F.substring(output, second + size, third - second - size)
    middle = F.substring(output, third + size, F.length(output))
    return (F.when(form == "psm", F.concat(ahead, middle, behind))
            .when(form == "spm", F.concat(behind, middle, ahead)).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every rearranged text of the ``documents`` table, and of the text rebuilt from it."""
    return rearrange(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
