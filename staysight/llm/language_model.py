"""Scoring texts with a smoothed bigram model whose counts live in log-frequency Bloom filters.

A filter stores an n-gram's count as powers of a base: the n-gram is inserted once for each
power up to its count, and a reader probes power after power until one is missing. Counts are
rounded down, so the smoothed probabilities of what may follow a word never exceed one in sum.

One filter for a whole corpus would outgrow every worker. So each block of documents gets a
filter of its own that holds the corpus-wide counts of just the n-grams in that block: its
size is bound by the block, not by the corpus. It leaves out the levels that the block's own
texts already show.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.blocks import ODD, in_blocks, mix, runs, word_numbers

BASE = 1.5
PROBES = 5
BITS_PER_ENTRY = 14
#: How many observations the shorter context counts for.
WEIGHT = 8.0
#: Least shares of the shorter context. Copied text fits a low one and new text a high one, so
#: a text's probability is its mean over all of them.
LEAST_SHARES = (0.02, 0.2, 0.5, 0.8)
#: Numbers of the end of a text and of the place before its first word.
END, START = np.uint64(1), np.uint64(2)
_KEY_BITS = np.uint64((1 << 40) - 1)

ASKED = "shard int, block int, words binary, word_counts binary, pairs binary, counts binary"
ANSWERED = "block int, shard int, tokens long, kinds long, word_counts binary, filter binary"


def levels(counts: np.ndarray) -> np.ndarray:
    """How many powers of the base are at most each count; 0 for a count of 0."""
    out = np.zeros(len(counts), np.int64)
    some = counts > 0
    out[some] = np.floor(np.log(counts[some]) / np.log(BASE) + 1e-9).astype(np.int64) + 1
    return out


def _hashes(keys: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A start and a step, whose sums are the hashes of each key at its level."""
    first = mix(keys + level.astype(np.uint64) * ODD)
    return first, mix(first) | np.uint64(1)


def _place(hashes: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * size) >> np.uint64(32)


def build_filter(keys: np.ndarray, known: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A log-frequency Bloom filter, as bytes, for readers who know that a key has ``known`` levels."""
    more = np.maximum(levels - known, 0)
    size = max(64, int(more.sum()) * BITS_PER_ENTRY + 7 & ~7)
    bits = np.zeros(size, bool)
    level = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more - known, more) + 1
    first, step = _hashes(np.repeat(keys, more), level)
    for k in range(PROBES):
        bits[_place(first + np.uint64(k) * step, np.uint64(size))] = True
    return np.packbits(bits)


def read_filter(bits: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, shards: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The levels of keys, from the ``known`` ones up; each key is looked up in its shard's part."""
    found, alive = known.copy(), np.arange(len(keys))
    while len(alive):
        first, step = _hashes(keys[alive], found[alive] + 1)
        size, start = sizes[shards[alive]].astype(np.uint64), starts[shards[alive]].astype(np.uint64)
        for _ in range(PROBES):
            at = _place(first, size) + start
            there = (bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8)) & np.uint8(128) > 0
            alive, first, step, size, start = alive[there], first[there] + step[there], step[there], size[there], start[there]
        found[alive] += 1
    return found


def _read(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a block, the token before each, and how many tokens each text has."""
    numbers, counts = word_numbers(block["text"])
    sizes = counts + 1
    tokens = np.full(sizes.sum(), END, np.uint64)
    tokens[np.arange(len(numbers)) + np.repeat(np.arange(len(counts)), counts)] = numbers
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[np.cumsum(sizes)[:-1]] = START
    return tokens, before, sizes


def _pairs(tokens: np.ndarray, before: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard and a 40-bit key of every bigram."""
    keys = mix(before * ODD + tokens)
    return ((keys >> np.uint64(40)) % np.uint64(shards)).astype(np.int64), keys & _KEY_BITS


def _count(keys: np.ndarray, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each is taught."""
    own, counts = np.unique(keys[taught], return_counts=True)
    every = np.union1d(own, np.unique(keys[~taught]))
    out = np.zeros(len(every), np.uint32)
    out[np.searchsorted(every, own)] = counts
    return every, out


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts by bytes: the lowest of all first. Most higher ones are zero and then compress to nothing."""
    return counts.view(np.uint8).reshape(-1, counts.itemsize).T.tobytes()


def unpack_counts(packed: Iterable[bytes], kind: str) -> np.ndarray:
    """The counts of some packed arrays, one after the other."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in packed]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Keys in ascending order, by their differences."""
    return pack_counts(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: Iterable[bytes]) -> np.ndarray:
    """The keys of some packed arrays, one after the other."""
    return np.concatenate([np.cumsum(unpack_counts([x], "<u8"), dtype=np.uint64) for x in packed])


def score(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """Score every text with what the rows marked in the boolean column ``learn`` say.

    Words are parted by white space, with A-Z as a-z; each text closes with an end token.
    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (add-half unigram log10 probability, exact counts) and
    ``score`` (bigram log10 probability). A null text has just the end token. Repeated rows
    count and are scored each. With nothing to learn from, all scores are 0.
    """
    blocks = in_blocks(docs, F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    shards = 2 * blocks.shards  # a shard holds both the words and the bigrams of its blocks

    def ask(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        tokens, before, sizes = _read(block)
        taught = np.repeat(block["learn"].to_numpy(bool), sizes)
        words, word_counts = _count(tokens, taught)
        word_shard = (mix(words) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(word_shard, kind="stable")
        words, word_counts, word_at = words[order], word_counts[order], runs(word_shard[order], shards)
        shard, pair = _pairs(tokens, before, shards)
        # 64 bits hold both while there are fewer than 2**24 shards.
        pairs, counts = _count(pair | (shard.astype(np.uint64) << np.uint64(40)), taught)
        pair_at = runs((pairs >> np.uint64(40)).astype(np.int64), shards)
        rows = []
        for s in range(shards):
            w, p = slice(*word_at[s : s + 2]), slice(*pair_at[s : s + 2])
            rows.append((s, key[0], pack_keys(words[w]), pack_counts(word_counts[w]), pack_keys(pairs[p] & _KEY_BITS), pack_counts(counts[p])))
        return pd.DataFrame(rows, columns=["shard", "block", "words", "word_counts", "pairs", "counts"])

    def answer(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        words, place = np.unique(unpack_keys(asked["words"]), return_inverse=True)
        taught = unpack_counts(asked["word_counts"], "<u4")
        word_counts = np.bincount(place, taught, len(words))[place].astype("<i8")
        kinds, tokens = int(len(np.unique(place[word_counts > 0]))), int(taught.sum())
        word_at = np.cumsum([0, *(len(x) // 8 for x in asked["words"])])
        told = [pack_counts(word_counts[a:b]) for a, b in zip(word_at[:-1], word_at[1:])]
        del words, place, word_counts, taught
        pair = unpack_keys(asked["pairs"])
        pairs, place = np.unique(pair, return_inverse=True)
        local = unpack_counts(asked["counts"], "<u4")
        known, total = levels(local), levels(np.bincount(place, local, len(pairs)))[place]
        pair_at = np.cumsum([0, *(len(x) // 8 for x in asked["pairs"])])
        rows = []
        for k, block in enumerate(asked["block"]):
            p = slice(*pair_at[k : k + 2])
            rows.append((block, key[0], tokens, kinds, told[k], build_filter(pair[p], known[p], total[p]).tobytes()))
        return pd.DataFrame(rows, columns=["block", "shard", "tokens", "kinds", "word_counts", "filter"])

    def rate(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame(columns=["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
        answers = answers.sort_values("shard")
        tokens, before, sizes = _read(block)
        total, kinds = int(answers["tokens"].sum()), int(answers["kinds"].sum())
        taught = np.repeat(block["learn"].to_numpy(bool), sizes)
        words, _ = _count(tokens, taught)
        word_counts = np.empty(len(words), np.int64)
        word_counts[np.argsort(mix(words) % np.uint64(shards), kind="stable")] = unpack_counts(answers["word_counts"], "<i8")
        seen = word_counts[np.searchsorted(words, tokens)].astype(float)
        first = before == START
        contexts = word_counts[np.searchsorted(words, np.where(first, END, before))].astype(float)  # as many texts start as end
        parts = [np.frombuffer(x, np.uint8) for x in answers["filter"]]
        bits, lengths = np.concatenate(parts), np.array([8 * len(x) for x in parts], np.int64)
        shard, pair = _pairs(tokens, before, shards)
        pair |= shard.astype(np.uint64) << np.uint64(40)
        distinct, own = _count(pair, taught)
        found = read_filter(bits, np.cumsum(lengths) - lengths, lengths, distinct & _KEY_BITS, (distinct >> np.uint64(40)).astype(np.int64), levels(own))
        pairs = np.where(found > 0, np.ceil(BASE ** (found - 1.0) - 1e-9), 0)[np.searchsorted(distinct, pair)]
        alone = (seen + 0.5) / (total + 0.5 * (kinds + 1))
        direct = np.minimum(pairs, np.minimum(seen, contexts)) / np.maximum(contexts, 1)
        starts, rated = np.cumsum(sizes) - sizes, []
        for least in LEAST_SHARES:
            share = least + (1 - least) * WEIGHT / (contexts + WEIGHT)
            rated.append(np.add.reduceat(np.log10((1 - share) * direct + share * alone), starts))
        best = np.max(rated, axis=0)
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"].astype("Int64"),
                "learn": block["learn"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                "train_tokens": total,
                "base_score": np.add.reduceat(np.log10(alone), starts),
                "score": best + np.log10(np.mean(10 ** (np.array(rated) - best), axis=0)),
            }
        )

    answers = blocks.docs.groupBy("block").applyInPandas(ask, ASKED).groupBy("shard").applyInPandas(answer, ANSWERED)
    result = "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(rate, result)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents of a corpus folder, learning from four fifths of them."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(True))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (~held).alias("learn"))
    rated = score(docs)
    return rated.select("doc_id", (~F.col("learn")).alias("held_out"), *rated.columns[2:])
