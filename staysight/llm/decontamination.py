"""Search for benchmark passages in training documents, allowing for small edits.

Benchmark items are cut into overlapping segments: short ones that start every few bytes, so
that an excerpt of a sentence holds one wherever it starts, and long ones that allow for more
edits. Two strings within ``k`` edits of each
other share a least number of character q-grams, and all of these lie on diagonals at most
``k`` apart (the q-gram lemma). So a task looks up every q-gram of its texts, counts the hits
of each segment in overlapping diagonal bands, and aligns only what reaches the bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 8
#: Lengths of segments in bytes, and the bytes from the start of one to that of the next.
SEGMENTS = ((100, 50), (46, 4))
EDIT_SHARE = 0.05
#: Shorter items say too little to be found by.
MIN_ITEM = 24
#: Benchmark text that one pass over the documents searches for.
BLOCK_CHARS = 600_000
#: Text that a task searches at once; longer single texts are searched alone.
CHUNK_BYTES = 4_000_000
#: Places where q-grams of a text and of segments agree that are compared at once.
SLICE_HITS = 2_000_000
_HASH, _BITS = np.uint64(0x9E3779B97F4A7C15), 24


def normalise(text: str | None) -> bytes:
    """Lower-case the letters A to Z and put one space between words."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def _grams(text: bytes) -> np.ndarray:
    """The eight bytes from every place of a text, as integers."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, strides=(1,))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _HASH) >> np.uint64(64 - _BITS)


def edits_within(segment: bytes, text: bytes, k: int, low: int, high: int) -> int | None:
    """Fewest edits, up to ``k``, from ``segment`` to any part of ``text`` on diagonals ``low`` to ``high``."""
    width, far = high - low + 1, k + 1
    row = [0 if 0 <= low + j <= len(text) else far for j in range(width)]
    for i, letter in enumerate(segment, 1):
        last, new = far, []
        for j in range(width):
            at = i + low + j
            best = far
            if 0 <= at <= len(text):
                if at > 0:
                    best = min(row[j] + (text[at - 1] != letter), last + 1)
                if j + 1 < width:
                    best = min(best, row[j + 1] + 1)
                best = min(best, far)
            new.append(best)
            last = best
        row = new
        if min(row) > k:
            return None
    return min(row)


class PassageIndex:
    """The segments of some benchmark items and where their q-grams occur."""

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        self.segments: list[tuple[int, bytes, int, int]] = []  # item, text, edits allowed, hits needed
        numbers: list[int] = []  # of the item that each segment belongs to
        for number, (item_id, text) in enumerate(items):
            whole = normalise(text)
            if len(whole) < MIN_ITEM:
                continue
            parts: dict[bytes, None] = {}
            for size, stride in SEGMENTS:
                starts = {*range(0, max(1, len(whole) - size + 1), stride), max(0, len(whole) - size)}
                parts |= {whole[start : start + size]: None for start in sorted(starts)}
            for part in parts:
                k = int(EDIT_SHARE * len(part))
                self.segments.append((item_id, part, k, len(part) + 1 - Q * (k + 1)))
                numbers.append(number)
        self.items = np.array(numbers, np.int64)
        #: No band of a segment covers more of a text than this.
        self.reach = max((len(part) + 2 * (k + 1) for _, part, k, _ in self.segments), default=0)
        sizes = [max(0, len(s[1]) - Q + 1) for s in self.segments]
        grams = np.concatenate([_grams(s[1]) for s in self.segments]) if self.segments else np.zeros(0, "<u8")
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.offset = (np.concatenate([np.arange(n) for n in sizes]) if sizes else np.zeros(0, np.int64))[order]
        self.edits = np.array([s[2] for s in self.segments], np.int64)
        self.needed = np.array([s[3] for s in self.segments], np.int64)
        #: For each number of hits needed, the longest stretch that may hold them.
        self.windows = {int(t): int(max(len(s[1]) + s[2] for s in self.segments if s[3] == t)) - Q for t in set(self.needed.tolist())}
        self.known = np.zeros(1 << _BITS, bool)
        self.known[_slots(self.grams)] = True

    def _dense(self, places: np.ndarray) -> np.ndarray:
        """Of the places with a hit, those near enough others for some segment."""
        keep = np.zeros(len(places), bool)
        for needed, window in self.windows.items():
            if needed <= len(places):
                first = np.flatnonzero(places[needed - 1 :] - places[: len(places) - needed + 1] <= window)
                edge = np.zeros(len(places) + 1, np.int32)
                edge[first] += 1
                np.add.at(edge, first + needed, -1)
                keep |= np.cumsum(edge[:-1]) > 0
        return places[keep]

    def search(self, text: bytes) -> list[tuple[int, int, int]]:
        """Matches as ``(place, item_id, edits)``; texts joined by line ends don't mix."""
        if not self.segments or len(text) < Q:
            return []
        grams = _grams(text)
        places = self._dense(np.flatnonzero(self.known[_slots(grams)]))
        if not len(places):
            return []
        first, last = (np.searchsorted(self.grams, grams[places], side) for side in ("left", "right"))
        places = self._dense(places[last > first])
        if not len(places):
            return []
        first, last = (np.searchsorted(self.grams, grams[places], side) for side in ("left", "right"))
        breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
        found, exact = [], set()
        for part in self._slices(places, last - first):
            start, end = np.searchsorted(breaks, places[part][[0, -1]])
            done = [item for number, item in exact if number == start == end]
            found += self._align(text, breaks, self._bands(places[part], first[part], last[part], done), exact)
        return found

    def _slices(self, places: np.ndarray, hits: np.ndarray) -> Iterator[slice]:
        """Runs of places with about ``SLICE_HITS`` hits each, which overlap so that each band lies within one."""
        total, start = np.cumsum(hits), 0
        while True:
            enough = np.searchsorted(total, total[start] - hits[start] + SLICE_HITS, "right")
            stop = int(max(enough, np.searchsorted(places, places[start] + 2 * self.reach)))
            yield slice(start, stop)
            if stop >= len(places):
                return
            start = int(np.searchsorted(places, places[stop] - self.reach))

    def _bands(self, places: np.ndarray, first: np.ndarray, last: np.ndarray, done: list[int]) -> np.ndarray:
        """Segments and diagonal bands with enough hits, but for items that are ``done``; packed as 32 bits each."""
        n = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        place, owner = np.repeat(places, n), self.owner[at]
        if done:
            left = ~np.isin(self.items, done)[owner]
            at, place, owner = at[left], place[left], owner[left]
        band = (place - self.offset[at]) // (self.edits[owner] + 1)
        # Every hit counts for its band and the one before, so neighbouring bands overlap.
        # Segment, band and the place from the band's start are packed into one number (24, 32 and 8 bits).
        hits = np.concatenate([(owner << 40) + ((b + 256) << 8) + place - b * (self.edits[owner] + 1) for b in (band, band - 1)])
        hits.sort()
        groups = hits[np.diff(hits, prepend=-1) != 0] >> 8
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        groups, counts = groups[starts], np.diff(starts, append=len(groups))
        return groups[counts >= self.needed[groups >> 32]]

    def _align(self, text: bytes, breaks: np.ndarray, groups: np.ndarray, exact: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The bands that hold their segment within its edits.

        ``exact`` gathers the texts and items that match without edits; nothing more is to be
        learned about these. Repetitive texts show the same window again and again, so each is
        aligned once.
        """
        found, known = [], {}
        lows = ((groups & 0xFFFFFFFF) - 256) * (self.edits[groups >> 32] + 1)
        numbers = np.searchsorted(breaks, lows + MIN_ITEM // 2)
        for owner, low, number in zip((groups >> 32).tolist(), lows.tolist(), numbers.tolist()):
            item_id, part, k, _ = self.segments[owner]
            pair = number, int(self.items[owner])
            if pair in exact:
                continue
            base = max(0, low - k)
            window = text[base : max(0, low + 2 * (k + 1)) + len(part) + k]
            case = owner, low - base, window
            if case not in known:
                known[case] = 0 if part in window else edits_within(part, window, k, low - base, low - base + 2 * k + 1)
            edits = known[case]
            if edits is not None:
                found.append((max(0, low), item_id, edits))
                if edits == 0:
                    exact.add(pair)
        return found

    def search_all(self, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int]]:
        """Matches in many texts as ``(number of the text, item_id, edits)``."""

        def flush(numbers: list[int], parts: list[bytes]) -> Iterator[tuple[int, int, int]]:
            starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
            for place, item_id, edits in self.search(b"\n".join(parts)):
                # A band may start before its text does; the match lies half a segment on.
                yield numbers[int(np.searchsorted(starts, place + MIN_ITEM // 2, "right")) - 1], item_id, edits

        numbers, parts, size = [], [], 0
        for number, text in enumerate(texts):
            part = normalise(text)
            numbers.append(number)
            parts.append(part)
            size += len(part)
            if size >= CHUNK_BYTES:
                yield from flush(numbers, parts)
                numbers, parts, size = [], [], 0
        if parts:
            yield from flush(numbers, parts)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``BLOCK_CHARS``, so any size can be searched for."""
    blocks = -(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    for block in range(blocks):
        yield [(r["item_id"], r["text"]) for r in benchmark.where(own == block).select("item_id", "text").collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items occur in which documents: ``doc_id``, ``item_id`` and ``edits``.

    ``edits`` is the fewest of any matching segment. Null texts and items shorter than
    ``MIN_ITEM`` match nothing. A row per pair and input row, none for clean documents.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for block in benchmark_blocks(benchmark):

        def search(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            index = PassageIndex(block)
            for batch in batches:
                best: dict[tuple[int, int], int] = {}
                for number, item_id, edits in index.search_all(batch["text"]):
                    best[number, item_id] = min(edits, best.get((number, item_id), edits))
                rows = pd.DataFrame([(n, i, e) for (n, i), e in best.items()], columns=["n", "item_id", "edits"], dtype="Int64")
                ids = batch["doc_id"].astype("Int64").to_numpy()[rows["n"].astype(int)]
                yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "item_id": rows["item_id"], "edits": rows["edits"]})

        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(search, found.schema))
    return found


def is_clean(text: Column, block: list[tuple[int, str]]) -> Column:
    """Whether a text holds no passage of these benchmark items."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(block)
        for texts in batches:
            out = np.ones(len(texts), bool)
            out[[number for number, _, _ in index.search_all(texts)]] = False
            yield pd.Series(out)

    return clean(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with all their columns."""
    for block in benchmark_blocks(benchmark):
        docs = docs.where(is_clean(F.col("text"), block))
    return docs


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents of a corpus folder for the passages of its benchmark."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
