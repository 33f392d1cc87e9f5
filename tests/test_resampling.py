"""kNN scoring and synthetic oversampling on the smallest tables, against brute force.

The brute-force versions hold every training row in numpy; the jobs never do.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from staysight.plans import models


@pytest.fixture(scope="module")
def matrix(spark, sf0001):
    m, _ = models.learner_matrix(spark, sf0001, encoding="onehot", scale=True)
    pdf = m.select("encounter_id", "split", "label", vector_to_array("features").alias("vec")).toPandas()
    pdf["vec"] = pdf["vec"].map(np.asarray)
    return pdf


def _sorted_neighbours(x: np.ndarray, ref: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.sqrt(((ref - x) ** 2).sum(axis=1))
    order = np.lexsort((ids, d))
    return d[order], order


def test_knn_score_matches_brute_force(spark, sf0001, matrix):
    k = 25
    got = models.knn_score(spark, sf0001, k=k).toPandas().set_index("encounter_id")
    train = matrix[matrix["split"] == "train"]
    held = matrix[matrix["split"] != "train"]
    ref = np.stack(train["vec"].to_numpy())
    # Ties at equal distance go to the vector first held by the smaller stay id.
    first_id = train.groupby(train["vec"].map(lambda v: v.tobytes()))["encounter_id"].transform("min").to_numpy()
    labels = train["label"].to_numpy()
    assert len(got) == len(held)
    for row in held.itertuples():
        d, order = _sorted_neighbours(row.vec, ref, first_id)
        # Rows of the same vector are interchangeable: a vector cut at the k-th place
        # counts its positives in proportion, as the job does.
        sel_d = d[:k]
        cut = order[:k]
        vec_of = first_id[cut]
        pos = np.zeros(k)
        for i, v in enumerate(vec_of):
            same = first_id == v
            pos[i] = labels[same].mean()
        if (sel_d == 0).any():
            want = pos[sel_d == 0].mean()
        else:
            w = 1.0 / sel_d
            want = (w * pos).sum() / w.sum()
        assert got.loc[row.encounter_id, "score"] == pytest.approx(want, abs=1e-9)
        assert got.loc[row.encounter_id, "split"] == row.split
