"""Packing tokenised documents into sequences of a fixed length.

Only the number of pieces of each length decides a packing, and there are at most as many
lengths as tokens in a sequence. So Spark counts the lengths, a small solver packs the
counts, whole runs of equal pieces at a time, and a join places every piece:

1. Reduction by dominance (after Martello and Toth): where a set of pieces beside the
   longest remaining piece is provably as good as any other, that sequence is fixed.
2. Best fit, longest piece first, places what the reduction leaves open.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words whose ids a Python worker remembers; they take about 160 MB.
REMEMBERED_WORDS = 800_000
REMEMBERED_CHARS = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes, looked up once for each word.

    For a tokenizer that drops white space and never joins words across it, the ids of a
    text are those of its words in order.
    """

    #: Python splits on these, the tokenizers don't.
    NOT_SPACE = re.compile("[\x1c-\x1f]")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        #: Marks that the tokenizer parts from a word before them, and whether it ignores case.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: [text]
        self.marks = "".join(mark for mark in string.punctuation if len(split(f"a{mark}")) == 2)
        self.ignores_case = self.encode("aBÉ") == self.encode("abé")

    def of(self, text: str) -> bytes:
        if self.NOT_SPACE.search(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        stem, latin = word.rstrip(self.marks), max(word) < "\u0100"  # lower case can change other letters' kind
        if latin and stem != word and stem.isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif latin and self.ignores_case and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self.encode(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                for old in list(islice(self, REMEMBERED_WORDS // 4)):
                    del self[old]
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> _WordIds:
    """The ids that this Python worker remembers from task to task."""
    return _WordIds(tokenizer_file)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids, closed by ``END_ID``, into pieces of at most ``size`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the CRC-32 of the piece's ids.
    A null text is an empty document of one closing id; repeated rows stay repeated.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = _word_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = ids_of.of(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((None if pd.isna(doc_id) else int(doc_id), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


class _Stock:
    """How many pieces of each length are left, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.left = {k: v for k, v in counts.items() if v > 0}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)

    def longest_within(self, room: int) -> int | None:
        at = bisect_right(self.lengths, room)
        return self.lengths[at - 1] if at else None

    def take(self, length: int, n: int) -> int:
        """Take ``n`` pieces; returns the rank of the first among all of that length."""
        first = self.used[length]
        self.used[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)
        return first


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` (length: number of pieces) into as few sequences as it can.

    Returns runs ``(length, first_rank, n, first_sequence, offset)``: the ``n`` pieces of
    that length from ``first_rank`` on go to consecutive sequences, each at ``offset``.
    """
    stock, runs, made = _Stock(counts), [], 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, stock.take(length, n), n, sequence, offset))

    # Reduction. For each length from the longest down: what may stand beside it for good?
    for length in sorted(stock.left, reverse=True):
        while n := stock.left.get(length, 0):
            room = size - length
            partner = stock.longest_within(room)
            if partner == length and n == 1:
                at = stock.lengths.index(length)
                partner = stock.lengths[at - 1] if at else None
            if partner is None:  # nothing fits beside it
                place(length, n, made, 0)
                made += n
                continue
            smallest = stock.lengths[0]
            second = smallest if stock.left[smallest] > 1 else (stock.lengths[1] if len(stock.lengths) > 1 else size)
            # An exact fill dominates every other set; so does the longest partner if no two fit.
            if partner != room and smallest + second <= room:
                break
            n = n // 2 if partner == length else min(n, stock.left[partner])
            place(length, n, made, 0)
            place(partner, n, made, length)
            made += n

    # Best fit, longest first: each run goes to the open sequences with the least room that holds it.
    rooms: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_runs:
                insort(rooms, room)
                open_runs[room] = []
            open_runs[room].append((first, n))

    for length in sorted(stock.left, reverse=True):
        while n := stock.left.get(length, 0):
            at = bisect_right(rooms, length - 1)
            if at == len(rooms):  # none is open: start as many as these pieces fill
                each = size // length
                fresh = -(-n // each)
                full, rest = n // each, n % each
                for k in range(each):
                    if m := full + (k < rest and fresh > full):
                        place(length, m, made, k * length)
                leave(size - each * length, made, full)
                if rest:
                    leave(size - rest * length, made + full, 1)
                made += fresh
                continue
            room = rooms[at]
            first, there = open_runs[room].pop()
            n = min(n, there)
            place(length, n, first, size - room)
            leave(room, first + n, there - n)
            if not open_runs[room]:
                del open_runs[room]
                rooms.remove(room)
            leave(room - length, first, n)
    return runs


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``.

    Rows are interchangeable within a length, so ranks are taken per length and hash block
    and then shifted by the block's place; no length passes through one task. ``pieces``
    is read several times and should be a stored table. An empty table stays empty.
    """
    spark = pieces.sparkSession
    blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    own = [c for c in pieces.columns]
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int"))
    per_block = dealt.groupBy("length", "_block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    runs = spark.createDataFrame(plan_sequences(counts, size), "length long, _first long, _n long, _sequence long, offset long")
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "_block"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    # Runs are split at the borders of 1,024 ranks, so that the join has a key to meet on.
    step = 1024
    keyed = runs.withColumn("_part", F.explode(F.sequence(F.floor(F.col("_first") / step), F.floor((F.col("_first") + F.col("_n") - 1) / step))))
    placed = ranked.withColumn("_part", F.floor(F.col("_rank") / step)).join(keyed, ["length", "_part"])
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_n"))
    return placed.where(inside).select(*own, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def pack_texts(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and pack their pieces: the pieces' columns, ``sequence_id`` and ``offset``."""
    return pack(cut_lineage(tokenised_pieces(docs, tokenizer_file, size)), size)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents of a corpus folder into sequences of at most 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
