"""Snapshots, drift and training text: reference SQL, and the laws they have to keep."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from cellforge.operators.training import parse_training_text
from cellforge.plans import model_inputs as mi

CASES = [
    (mi.feature_snapshots, mi.FEATURE_SNAPSHOTS_SQL),
    (mi.bin_edges_after_cutoff, mi.BIN_EDGES_AFTER_CUTOFF_SQL),
    (mi.binned_stay_calculator, mi.BINNED_STAY_SQL),
    (mi.feature_dataset_reload, mi.FEATURE_DATASET_RELOAD_SQL),
    (mi.feature_drift_report, mi.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_training_table_has_every_labelled_user_and_known_indices(spark, sf001):
    table = mi.training_table_job(spark, sf001)
    rows = table.collect()
    con = duck(sf001)
    labels = dict(con.execute("SELECT userid, label FROM user_labels").fetchall())
    width = con.execute("SELECT count(*) FROM feature_dict").fetchone()[0]
    shares = {user: clicks for user, clicks in con.execute(mi.calculator_sql("category", "click", [("rate", "rate")])).fetchall()}
    assert {row["userid"]: row["label"] for row in rows} == labels and len(rows) == len(labels)
    assert parse_training_text(table, width, id_col="userid").where("reason is not null").count() == 0
    for row in rows:
        pairs = [pair.split(":") for pair in row["features"].split(",") if pair]
        indices = [int(index) for index, _ in pairs]
        assert indices == sorted(set(indices)) and all(0 <= index < width for index in indices)
        clicks = {category: share for category, share in shares.get(row["userid"], {}).items() if category >= 0}
        assert {i: float(share) for i, (_, share) in zip(indices, pairs) if i < 334} == pytest.approx(clicks, abs=6e-5)
