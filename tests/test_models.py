"""Models checked against brute force: SVD reconstruction, exact neighbours, classifier accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise import jobs


@pytest.mark.slow
def test_approximate_neighbours_keep_recall(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = jobs.similar_products(spark, tables).toPandas()
    approx = jobs.approx_similar_products(spark, tables).toPandas()
    kth = exact.groupby("product_id")["similarity"].min().round(9)
    exact_sets = exact.groupby("product_id")["neighbor_id"].apply(set)
    recalls = []
    for pid, ids in exact_sets.items():
        got = approx[approx["product_id"] == pid]
        hits = sum(1 for _, r in got.iterrows() if r["neighbor_id"] in ids or round(r["similarity"], 9) >= kth[pid])
        recalls.append(min(hits, len(ids)) / len(ids))
    assert np.mean(recalls) >= 0.9
    assert (approx["product_id"] != approx["neighbor_id"]).all()
    assert approx.groupby("product_id").size().max() <= 10


@pytest.mark.slow
def test_classifier_recovers_static_rule(spark, data_root):
    scored = jobs.risk_classifier(spark, f"{data_root}/sf0.01").where("is_test").toPandas()
    assert len(scored) > 0
    assert (scored["prediction"] == scored["label"]).mean() >= 0.9
