"""Factorisation on real purchases, the classifier report, and the feedback retraining stream."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise import jobs


@pytest.mark.slow
def test_classifier_report_counts_held_out_lots(spark, data_root):
    tables = f"{data_root}/sf0.01"
    report = jobs.classifier_report(spark, tables).toPandas()
    classes = report[report["section"] == "class"]
    scored = jobs.risk_classifier(spark, tables).where("is_test").toPandas()
    assert sorted(classes["support"].tolist()) == sorted(scored["label"].value_counts().reindex([0, 1], fill_value=0).tolist())
    features = report[report["section"] == "feature"]
    assert 0 < len(features) <= 10
    assert (features["importance"].diff().dropna() <= 1e-12).all()


@pytest.mark.slow
def test_feedback_stream_appends_history_and_retrains(spark, data_root):
    tables = f"{data_root}/sf0.001"
    log = jobs.stream_feedback_retrain(spark, tables, k=5).toPandas()
    rows = jobs.feedback_to_purchases(spark, tables).count()
    assert log["total_rows"].max() == rows
    assert log["retrained"].any()
    assert log.loc[log["retrained"], "factor_rank"].max() == 5


def test_flag_limits_are_parameters(spark, data_root):
    tables = f"{data_root}/sf0.001"
    static = jobs.static_dead_stock_flags(spark, tables, horizon=10, min_units=5).collect()
    assert all(r.is_dead_stock_risk == (r.days_until_expiry <= 0 or (
        r.days_until_expiry < 10 and r.velocity * r.days_until_expiry < 5)) for r in static)
    dynamic = jobs.dynamic_dead_stock_flags(spark, tables, min_units=0, stock_share=0).collect()
    assert all(r.is_dead_stock_risk == (r.days_until_expiry <= 0 or (
        r.days_until_expiry <= r.threshold and r.velocity == 0)) for r in dynamic)
