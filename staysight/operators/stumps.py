"""Adaptive boosting of depth-1 trees as one small aggregate per round.

Inputs are cut into at most 256 ordered steps once. A round then needs only the boosted
weight of each class at each step of each input; the best stump follows from these sums. As
stumps add up, the model is a table with a value for every step, and a row's weight follows
from its own margin. So a round stores nothing, and a lost task is simply run again. Rows are
packed into blocks once, since handing over each row by itself would take most of a round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.operators.sampling import hash_rank
from staysight.session import cut_lineage

STEPS = 64
#: Rows that a block holds at least, but for the last one of a task.
BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class Steps:
    """How inputs become steps: the value of each category, and the borders of each input."""

    categories: dict[str, dict[str, float]]
    prior: float
    borders: dict[str, np.ndarray]

    def codes(self, rows: pd.DataFrame) -> np.ndarray:
        """A step for each row and input. Null numbers come first, unknown texts count as average."""
        out = np.zeros((len(rows), len(self.borders)), np.uint8)
        for k, (name, borders) in enumerate(self.borders.items()):
            values = rows[name]
            if name in self.categories:
                values = values.fillna("").map(self.categories[name]).fillna(self.prior)
            out[:, k] = np.searchsorted(borders, values.astype(float).fillna(-np.inf), side="right")
        return out


def _value_counts(batches: Iterator[pa.RecordBatch], texts: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows and positives for each value of each text column, batch by batch."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for name in texts:
            found = pa.table({"value": table[name], "label": table["label"]}).group_by("value").aggregate([("label", "count"), ("label", "sum")])
            columns = [pa.array([name] * len(found)), found["value"], found["label_count"], found["label_sum"]]
            yield from pa.table(columns, names=["name", "value", "n", "p"]).to_batches()


def fit_steps(train: DataFrame, texts: list[str], numbers: list[str], min_share: float = 1e-4, min_rows: int = 20) -> Steps:
    """Steps from training rows with ``label``: categories by their smoothed positive rate, then quantiles.

    Categories with fewer than ``min_rows`` rows or ``min_share`` of them count as average, so
    the table of categories stays small.
    """
    total = train.agg(F.count("*").alias("n"), F.coalesce(F.avg("label"), F.lit(0.0)).alias("prior")).first()
    filled = train.select(F.col("label").cast("long").alias("label"), *[F.coalesce(c, F.lit("")).alias(c) for c in texts])
    parts = filled.mapInArrow(lambda batches: _value_counts(batches, texts), "name string, value string, n long, p long")
    counts = parts.groupBy("name", "value").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    categories: dict[str, dict[str, float]] = {c: {} for c in texts}
    for row in counts.where(F.col("n") >= max(min_rows, min_share * total["n"])).collect():
        categories[row["name"]][row["value"]] = (row["p"] + min_rows * total["prior"]) / (row["n"] + min_rows)
    borders = {c: np.unique([*known.values(), total["prior"]]) for c, known in categories.items()}
    borders = {c: found[:: -(-len(found) // STEPS)] for c, found in borders.items()}
    shares = [k / STEPS for k in range(1, STEPS)]
    quantiles = train.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in numbers]).first()
    borders |= {c: np.unique(quantiles[c] or [0.0]) for c in numbers}
    return Steps(categories, total["prior"], borders)


def with_codes(rows: DataFrame, steps: Steps, *keep: str) -> DataFrame:
    """The columns ``keep`` of rows, and their steps as ``codes``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[list(keep)].assign(codes=[row.tobytes() for row in steps.codes(batch)])

    kept = rows.select(*keep, *steps.borders)
    return kept.mapInPandas(encode, ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in keep) + ", codes binary")


def margins(codes: pd.Series, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The steps of rows as an array, and what the model's ``table`` adds up to for each row."""
    steps = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), len(table))
    return steps, table[np.arange(len(table)), steps].sum(axis=1)


def _draw(size: int, seed: int) -> tuple[int, int]:
    """A factor and a shift that map the places below ``size`` onto themselves in another order."""
    rng = np.random.default_rng(seed)
    while True:
        factor = int(rng.integers(1, max(2, min(size, (1 << 62) // max(1, size)))))
        if math.gcd(factor, size) == 1:
            return factor, int(rng.integers(0, max(1, size)))


def _packed(batches: Iterator[pd.DataFrame], inputs: int) -> Iterator[pd.DataFrame]:
    """Rows of one label each, packed into blocks that hold their steps input by input."""
    held: dict[int, list] = {0: [], 1: []}

    def pack(label: int) -> pd.DataFrame:
        places, codes = (b"".join(x) for x in zip(*held[label]))
        held[label] = []
        columns = np.frombuffer(codes, np.uint8).reshape(-1, inputs).T.tobytes()
        return pd.DataFrame([(label, len(codes) // inputs, places, columns)], columns=["label", "n", "places", "columns"])

    for batch in batches:
        for label, own in batch.groupby("label"):
            held[label].append((own["place"].to_numpy(np.int64).tobytes(), b"".join(own["codes"])))
            if sum(len(places) for places, _ in held[label]) >= 8 * BLOCK_ROWS:
                yield pack(label)
    for label, left in held.items():
        if left:
            yield pack(label)


def boost_stumps(train: DataFrame, inputs: int, *, rounds: int, rate: float, undersample: bool, seed: int = 37) -> np.ndarray:
    """Boost stumps on rows with ``encounter_id``, ``label`` and ``codes``; returns the model's table.

    With ``undersample`` every round sees all positives and equally many negatives, drawn
    afresh without replacement: negatives are put in a random order once, and each round takes
    the first places of another permutation of it. Otherwise both classes weigh the same.
    """
    rows = hash_rank(train, ["label"], "encounter_id", seed, "place") if undersample else train.withColumn("place", F.lit(1))
    rows = rows.select("label", F.col("place").cast("long").alias("place"), "codes")
    blocks = cut_lineage(rows.mapInPandas(lambda batches: _packed(batches, inputs), "label int, n long, places binary, columns binary"))
    sizes = {row["label"]: row["n"] for row in blocks.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    positives, negatives = sizes.get(1, 0), sizes.get(0, 0)
    table = np.zeros((inputs, 256))
    if not positives or not negatives:
        return table
    balance = 1.0 if undersample else positives / negatives
    for number in range(rounds):
        factor, shift = _draw(negatives, seed + number)

        def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, used = np.zeros((2, inputs, 256)), np.flatnonzero(table.any(axis=1))
            for batch in batches:
                for label, places, columns in zip(batch["label"], batch["places"], batch["columns"]):
                    steps = np.frombuffer(columns, np.uint8).reshape(inputs, -1)
                    if undersample and label == 0:
                        steps = steps[:, ((np.frombuffer(places, np.int64) - 1) * factor + shift) % negatives < positives]
                    margin = np.zeros(steps.shape[1])
                    for column in used:
                        margin += table[column][steps[column]]
                    weight = np.exp(-margin) if label else balance * np.exp(margin)
                    for own, column in zip(sums[label], steps):
                        own += np.bincount(column, weight, 256)
            sums = sums.reshape(2, -1)
            found = np.flatnonzero(sums.any(axis=0))
            yield pd.DataFrame({"place": found, "negative": sums[0, found], "positive": sums[1, found]})

        parts = blocks.mapInPandas(weigh, "place int, negative double, positive double")
        total = parts.groupBy("place").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive")).toPandas()
        sums = np.zeros((2, inputs * 256))
        sums[:, total["place"]] = total[["negative", "positive"]].to_numpy().T
        below = sums.reshape(2, inputs, 256).cumsum(axis=2)
        every = below[:, :1, -1:]
        # How much weight is wrong if rows above a step are taken for positive, or those up to it.
        wrong = np.stack([below[1] + every[0] - below[0], below[0] + every[1] - below[1]]) / every.sum()
        side, column, step = np.unravel_index(np.round(wrong, 12).argmin(), wrong.shape)
        error = min(max(wrong[side, column, step], 1e-10), 0.5)
        vote = rate * 0.5 * math.log((1 - error) / error) * (1 if side == 0 else -1)
        table[column] += np.where(np.arange(256) > step, vote, -vote)
    return table


def score_stumps(rows: DataFrame, table: np.ndarray, *keep: str) -> DataFrame:
    """The columns ``keep`` of rows with ``codes``, and their risk ``score``."""

    @F.pandas_udf("double")
    def risk(codes: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-2 * margins(codes, table)[1])))

    return rows.select(*keep, risk("codes").alias("score"))
