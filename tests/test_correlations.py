"""The correlation matrix against pandas on the same stays."""

from __future__ import annotations

import numpy as np
import pandas as pd

from staysight.plans import profiles


def test_correlation_matrix_matches_pandas(spark, sf001):
    got = profiles.correlation_matrix(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/encounters.parquet").drop_duplicates("encounter_id")
    raw = raw[~raw["discharge_disposition_id"].isin([11, 13, 14, 19, 20, 21])].copy()
    raw["label"] = (raw["readmitted"] == "<30").astype(int)
    x = raw[profiles.CORRELATION_VARIABLES].astype(float)
    want = {"pearson": x.corr(), "spearman": x.rank(method="average").corr()}
    assert len(got) == 2 * len(profiles.CORRELATION_VARIABLES) ** 2
    for r in got.itertuples():
        w = want[r.method].loc[r.column_a, r.column_b]
        if np.isnan(w):
            assert r.corr is None or np.isnan(r.corr)
        else:
            assert abs(r.corr - w) < 1e-9
    strength = want["pearson"]["label"].abs().drop("label").sort_values(ascending=False, kind="stable")
    order = ["label"] + sorted(strength.index, key=lambda c: (-strength[c], c))
    ranks = got.drop_duplicates("column_a").set_index("column_a")["label_rank"]
    assert [ranks[c] for c in order] == list(range(1, len(order) + 1))
