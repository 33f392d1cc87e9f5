"""Removal of long byte strings that an earlier document already holds.

All places where two documents share ``LENGTH`` bytes are found with a Burrows-Wheeler
transform: intervals of its suffix order are expanded backward, breadth first, which yields
the borders between suffixes by increasing length of their common prefix. Expansion stops at
``LENGTH``; suffixes without a border between them share at least that much.

The transform is built in parts of bounded size. Every string of ``LENGTH`` bytes has an
anchor, the place in it with the least hash of ``GRAM`` bytes, so equal strings have equal
anchors. The strings around an anchor form one stretch of text. Stretches that occur
everywhere in the same form are settled by their hash alone; the others are sent, once each,
to the part that their anchor belongs to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.blocks import ODD, in_blocks, mix, prefix_sums, runs

LENGTH = 50
GRAM = 18
#: Characters of a block: a task holds its texts, and several times their room for what is known of them.
BLOCK_CHARS = 2_000_000
#: Text whose anchors are found at once; a longer single text is read alone.
CHUNK_BYTES = 1 << 20
#: Parts that a shard's open stretches are compared in.
PARTS_PER_SHARD = 4
#: Never a byte of UTF-8.
BREAK = b"\xff"
NO_ID = np.iinfo(np.int64).max
_MASK = np.uint64((1 << 40) - 1)

KEEP, DROP, COMPARE = 0, 1, 2


def _order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of a text in the order of their first ``depth`` bytes, at least."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    rank = np.ndarray((len(text),), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(rank)
        own = rank[order]
        place = np.concatenate([[0], np.cumsum(own[1:] != own[:-1])]).astype(np.uint64)
        if known >= depth or place[-1] == len(text) - 1:
            return order
        dense = np.empty(len(text), np.uint64)
        dense[order] = place + np.uint64(1)
        later = np.concatenate([dense[known:], np.zeros(min(known, len(text)), np.uint64)])[: len(text)]
        rank, known = (dense << np.uint64(32)) | later, known * 2


def common_prefix_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order of a text, and a mark where a suffix shares under ``length`` bytes with the one before.

    Backward expansion: an interval holds the suffixes that start with some string. Stepping
    to the byte before each of them gives the intervals of strings longer by one. The end of
    an interval is a border, first found at the length of the common prefix there; intervals
    that find no new border are not expanded again.
    """
    n = len(text)
    order = _order(text, length + 1)
    before = text[order - 1]
    step = np.empty(n, np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(n)
    heads = np.zeros(n + 1, bool)
    heads[np.cumsum(np.bincount(before, minlength=256))] = True
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    places, owners, owner_of = np.arange(n), np.zeros(n, np.int64), np.empty(n, np.int64)
    for _ in range(length):
        if not len(places):
            break
        moved = step[places]
        owner_of[moved] = owners
        if len(moved) > n // 32:
            reached = np.zeros(n, bool)
            reached[moved] = True
            moved = np.flatnonzero(reached)
        else:
            moved = np.sort(moved)
        owners = owner_of[moved]
        first = np.concatenate([[True], (owners[1:] != owners[:-1]) | (np.diff(moved) != 1) | heads[moved[1:]]])
        starts = np.flatnonzero(first)
        ends = moved[np.concatenate([starts[1:] - 1, [len(moved) - 1]])] + 1
        fresh = ~border[ends] | (ends == n)
        border[ends] = True
        interval = np.cumsum(first) - 1
        stay = fresh[interval]
        places, owners = moved[stay], interval[stay]
    return order, border[:n]


def earliest_owner(parts: list[bytes], owners: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each part, the least owner of any part that holds the ``length`` bytes from each place on."""
    if not parts:
        return []
    text = np.frombuffer(BREAK + BREAK.join(parts) + BREAK, np.uint8)
    sizes = np.array([len(p) for p in parts])
    starts = 1 + np.cumsum(sizes + 1) - (sizes + 1)
    owner = np.full(len(text), NO_ID)
    for start, size, own in zip(starts, sizes, owners):
        owner[start : start + max(0, size - length + 1)] = own
    order, border = common_prefix_groups(text, length)
    heads = np.flatnonzero(border)
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.append(heads, len(text))))
    return [least[s : s + max(0, n - length + 1)] for s, n in zip(starts, sizes)]


def may_share(parts: list[bytes], anchors: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each part may have a string of ``length`` bytes around its anchor in common with another.

    Such a string reaches half of its other bytes beyond the anchor, on the left or the right,
    so the parts agree in the anchor and as many bytes on that side.
    """
    sizes, half = np.array([len(p) for p in parts]), (length - GRAM) // 2
    sums, factors = prefix_sums(np.frombuffer(b"".join(parts), np.uint8))
    starts, found = np.cumsum(sizes) - sizes, np.zeros(len(parts), bool)
    for low, high in ((anchors - half, anchors + GRAM), (anchors, anchors + GRAM + half)):
        inside = np.flatnonzero((low >= 0) & (high <= sizes))
        a, b = (starts + low)[inside], (starts + high)[inside]
        _, place, counts = np.unique(mix((sums[b] - sums[a]) * factors[a]), return_inverse=True, return_counts=True)
        found[inside] |= counts[place] > 1
    return found


def by_anchor(parts: list[bytes], anchors: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[np.ndarray]:
    """The numbers of the parts in groups of about ``size`` bytes. Parts with equal anchors stay together."""
    sizes = np.array([len(p) for p in parts])
    sums, factors = prefix_sums(np.frombuffer(b"".join(parts), np.uint8))
    at = np.cumsum(sizes) - sizes + anchors
    keys = (sums[at + GRAM] - sums[at]) * factors[at]
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    before = (np.cumsum(sizes[order]) - sizes[order])[heads]
    cuts = heads[1:][np.diff(before // size) > 0]
    yield from np.split(order, cuts)


def _stretches(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Number of the text, first and last string, anchor, its hash and the content's, of every stretch."""
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= CHUNK_BYTES):
            size += len(texts[to]) + 1
            to += 1
        data = np.frombuffer(BREAK.join(texts[at:to]) + BREAK, np.uint8)
        lengths = np.array([len(t) + 1 for t in texts[at:to]])
        if len(data) > length:
            sums, factors = prefix_sums(data)
            n = len(data) - GRAM + 1
            hashes = mix((sums[GRAM:] - sums[:n]) * factors[:n])
            # The high half of the hash over the place: a minimum finds the first least hash.
            least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
            width, span = length - GRAM + 1, 1
            while 2 * span <= width:
                least, span = np.minimum(least[:-span], least[span:]), 2 * span
            least = np.minimum(least[: len(least) - width + span], least[width - span :])
            text = np.repeat(np.arange(to - at), lengths)[: len(least)]
            last = np.cumsum(lengths) - 1 - length
            starts = np.flatnonzero(np.arange(len(least)) <= last[text])
            anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            if len(starts):
                new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)]))
                first, end = starts[new], starts[np.append(new[1:] - 1, len(starts) - 1)]
                content = mix((sums[end + length] - sums[first]) * factors[first])
                own = text[first]
                base = (np.cumsum(lengths) - lengths)[own]
                yield own + at, first - base, end - base, anchor[new] - base, hashes[anchor[new]], content
        at = to


class _Block:
    """The stretches of a block of documents, and the distinct ones in an order that all tasks agree on."""

    def __init__(self, block: pd.DataFrame, shards: int, length: int):
        self.rows = block["row"].to_numpy()
        self.ids = block["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
        self.texts = [(t or "").encode("utf-8", "surrogatepass") for t in block["text"]]
        parts = list(_stretches(self.texts, length))
        none = [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2
        self.text, self.first, self.last, self.anchor, anchor, content = (np.concatenate(x) for x in zip(*parts)) if parts else none
        self.shard = ((anchor >> np.uint64(40)) % np.uint64(shards)).astype(np.int64)
        self.key, self.content, self.doc = anchor & _MASK, content & _MASK, self.ids[self.text]
        form = mix(anchor * ODD + content)
        order = np.argsort(form)
        heads = np.flatnonzero(np.concatenate([[True], np.diff(form[order]) != 0]))[: len(order)]
        chosen, least = order[heads], np.minimum.reduceat(self.doc[order], heads) if len(order) else self.doc
        rank = np.lexsort((least, self.shard[chosen]))
        #: One of each distinct stretch, and the first document here that has it.
        self.chosen, self.least = chosen[rank], least[rank]
        place = np.empty(len(rank), np.int64)
        place[rank] = np.arange(len(rank))
        #: Which distinct stretch each is a copy of.
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.repeat(place, np.diff(np.append(heads, len(order))))


def _pack(numbers: np.ndarray) -> bytes:
    """40-bit numbers as five bytes each."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))[: len(starts)]
    return starts[new], ends[np.append(new[1:] - 1, len(ends) - 1)] if len(ends) else ends


ASKED = "shard int, block int, keys binary, contents binary, docs binary, counts binary"
SPANS = "block int, rows binary, starts binary, ends binary"
#: A row has either spans or stretches to compare, one for each block and part.
FOUND = f"{SPANS}, part int, docs binary, places binary, anchors binary, sizes binary, texts binary"


def repeated_spans(docs: DataFrame, length: int = LENGTH, *columns: Column) -> tuple[DataFrame, DataFrame]:
    """Blocks of documents, and the byte spans of each that an earlier document holds.

    The spans of a document come in several rows and may overlap.
    """
    blocks = in_blocks(docs, F.xxhash64("doc_id", "text").alias("row"), *columns, chars=BLOCK_CHARS)
    shards = blocks.shards

    def ask(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = _Block(rows, shards, length)
        at, out = runs(own.shard[own.chosen], shards), []
        for s in np.flatnonzero(np.diff(at)):
            part = own.chosen[at[s] : at[s + 1]]
            ids, counts = np.unique(own.least[at[s] : at[s + 1]], return_counts=True)
            out.append((int(s), key[0], _pack(own.key[part]), _pack(own.content[part]), ids.tobytes(), counts.astype("<u4").tobytes()))
        return pd.DataFrame(out, columns=["shard", "block", "keys", "contents", "docs", "counts"])

    def answer(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        keys, contents = (np.concatenate([_unpack(x) for x in asked[c]]) for c in ("keys", "contents"))
        docs = np.concatenate([np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, "<u4")) for d, n in zip(asked["docs"], asked["counts"])])
        order = np.lexsort((docs, contents, keys))
        k, c, d = keys[order], contents[order], docs[order]
        new_key = np.concatenate([[True], k[1:] != k[:-1]])
        new = new_key | np.concatenate([[True], c[1:] != c[:-1]])
        forms = np.bincount(np.cumsum(new_key) - 1, new)[np.cumsum(new_key) - 1]
        later = d > d[np.flatnonzero(new)][np.cumsum(new) - 1]
        codes = np.empty(len(keys), np.uint8)
        codes[order] = np.where(later, DROP, np.where(forms > 1, COMPARE, KEEP))
        at = np.cumsum([0, *(len(x) // 5 for x in asked["keys"])])
        return pd.DataFrame({"block": asked["block"], "shard": key[0], "codes": [codes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]})

    def settle(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own, out = _Block(rows, shards, length), []
        columns = ["block", "rows", "starts", "ends", "part", "docs", "places", "anchors", "sizes", "texts"]
        if not len(own.text):
            return pd.DataFrame(out, columns=columns)
        block = int(rows["block"].iloc[0])
        codes = np.frombuffer(b"".join(answers.sort_values("shard")["codes"]), np.uint8)[own.kind]
        codes = np.where(own.doc > own.least[own.kind], DROP, codes)
        drop = np.flatnonzero(codes == DROP)
        if len(drop):
            # Stretches come in order, so spans that touch are neighbours.
            text, starts, ends = own.text[drop], own.first[drop], own.last[drop] + length
            new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (starts[1:] > ends[:-1])]))
            ends = ends[np.append(new[1:] - 1, len(ends) - 1)]
            out.append((block, own.rows[text[new]].tobytes(), starts[new].tobytes(), ends.tobytes(), block % (PARTS_PER_SHARD * shards), *[None] * 5))
        # What needs a comparison goes to the part of its anchor.
        open_ = np.flatnonzero(codes == COMPARE)
        part_of = (own.key[open_] % np.uint64(PARTS_PER_SHARD)).astype(np.int64) * shards + own.shard[open_]
        order = np.argsort(part_of, kind="stable")
        open_, part_of = open_[order], part_of[order]
        heads = np.flatnonzero(np.concatenate([[True], np.diff(part_of) != 0]))[: len(open_)]
        for a, b in zip(heads, np.append(heads[1:], len(open_))):
            some = open_[a:b]
            first, end = own.first[some], own.last[some] + length
            texts = b"".join([own.texts[t][i:j] for t, i, j in zip(own.text[some].tolist(), first.tolist(), end.tolist())])
            numbers = (own.doc[some], first, own.anchor[some] - first, end - first)
            out.append((block, own.rows[own.text[some]].tobytes(), None, None, int(part_of[a]), *(n.astype(np.int64).tobytes() for n in numbers), texts))
        return pd.DataFrame(out, columns=columns)

    def compare(found: pd.DataFrame) -> pd.DataFrame:
        columns = ["block", "rows", "starts", "ends"]
        settled = found["texts"].isna()
        known, found = found.loc[settled, columns], found[~settled]
        if not len(found):
            return known
        row, doc, place, anchor, size = (np.frombuffer(b"".join(found[c]), np.int64) for c in ("rows", "docs", "places", "anchors", "sizes"))
        whole, end = b"".join(found["texts"]), np.cumsum(size)
        texts = [whole[a:b] for a, b in zip((end - size).tolist(), end.tolist())]
        open_ = np.flatnonzero(may_share(texts, anchor, length))
        if not len(open_):
            return known
        least: list = [None] * len(open_)
        for some in by_anchor([texts[i] for i in open_], anchor[open_]):
            for i, owners in zip(some, earliest_owner([texts[i] for i in open_[some]], doc[open_[some]], length)):
                least[i] = owners
        counts = size[open_] - length + 1
        of = np.repeat(open_, counts)
        hits = np.flatnonzero(np.concatenate(least) < doc[of])
        of, at = of[hits], (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))[hits] + place[of[hits]]
        new = np.concatenate([[True], (of[1:] != of[:-1]) | (np.diff(hits) != 1)])[: len(hits)]
        starts, ends, of = at[new], at[np.append(new[1:], True)[: len(hits)]] + length, of[new]
        borders = np.searchsorted(of, np.cumsum([0, *(len(r) // 8 for r in found["rows"])]))
        out = [(k, row[of[a:b]].tobytes(), starts[a:b].tobytes(), ends[a:b].tobytes()) for k, a, b in zip(found["block"], borders[:-1], borders[1:]) if b > a]
        return pd.concat([known, pd.DataFrame(out, columns=columns)])

    answers = blocks.docs.groupBy("block").applyInPandas(ask, ASKED).groupBy("shard").applyInPandas(answer, "block int, shard int, codes binary")
    found = blocks.docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(settle, FOUND)
    # Settled spans take the same way, so that all of this is one chain and runs once.
    return blocks.docs, found.groupBy("part").applyInPandas(compare, SPANS)


def _spans_by_row(spans: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    rows, starts, ends = (np.frombuffer(b"".join(spans[c]), np.int64) for c in ("rows", "starts", "ends"))
    if not len(rows):
        return {}
    # Texts laid out one after the other, far enough apart that their spans never touch.
    known, number = np.unique(rows, return_inverse=True)
    starts, ends = _merge(starts + (number << 32), ends + (number << 32))
    at = runs(starts >> 32, len(known))
    return {row: (starts[a:b] & 0xFFFFFFFF, ends[a:b] & 0xFFFFFFFF) for row, a, b in zip(known.tolist(), at[:-1], at[1:])}


def _without(text: bytes, spans: tuple[np.ndarray, np.ndarray] | None) -> bytes:
    if spans is None:
        return text
    starts, ends = spans
    return b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))


def digest_kept(docs: DataFrame) -> DataFrame:
    """What removal leaves of each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs) and
    ``kept_sha256``. Texts are judged as they came, as UTF-8. A null text is empty; a null id
    counts as the largest; rows with the same id remove nothing from each other.
    """

    def digest(rows: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        found, out = _spans_by_row(spans), []
        for doc_id, row, value in zip(rows["doc_id"].astype("Int64"), rows["row"], rows["text"]):
            text, own = (value or "").encode("utf-8", "surrogatepass"), found.get(row)
            kept = _without(text, own)
            out.append((doc_id, len(text), len(text) - len(kept), 0 if own is None else len(own[0]), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype({"doc_id": "Int64"})

    blocks, spans = repeated_spans(docs)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInPandas(digest, schema)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with all their columns, each ``text`` without what an earlier document holds.

    Strings of ``length`` bytes count as in :func:`digest_kept`. A character that loses only
    some of its bytes goes as a whole.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    names = [f"_{k}" for k in range(len(others))]

    def cut(rows: pa.Table, spans: pa.Table) -> pa.Table:
        found = _spans_by_row(spans.to_pandas())
        texts = [None if t is None else _without(t.encode("utf-8", "surrogatepass"), found.get(r)).decode("utf-8", "ignore") for r, t in zip(rows["row"].to_pylist(), rows["text"].to_pylist())]
        kept = rows.select(["doc_id", *names])
        return kept.append_column("text", pa.array(texts, rows["text"].type))

    blocks, spans = repeated_spans(docs, length, *(F.col(c).alias(n) for c, n in zip(others, names)))
    schema = blocks.select("doc_id", *names, "text").schema
    left = blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema)
    back = dict(zip(others, names))
    return left.select(*(F.col(back.get(c, c)).alias(c) for c in docs.columns))


def digest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings from all documents of a corpus folder and summarise what is left."""
    return digest_kept(spark.read.parquet(f"{data_dir}/documents.parquet"))
