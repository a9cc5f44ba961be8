"""Hand-worked feature cases, behaviour choices, properties and plan shape."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cellforge.operators.calculator import all_features, feature_calculator
from cellforge.operators.dimensions import bin_of, fit_edges
from cellforge.plans.features import render_feature_text
from cellforge.spec import Calculator, DateRange, FeatureSpec, Task

# Made-up click log: two rows in one cell, numeric and text order differing,
# a row on the cutoff, a zero total, cells that cancel, an entity out of range.
EVENTS = [
    ("u1", 1, 2, "2017-11-02"), ("u1", 1, 1, "2017-11-04"), ("u1", 2, 5, "2017-11-03"),
    ("u1", 10, 8, "2017-11-04"), ("u1", 3, 100, "2017-11-01"), ("u2", 2, 0, "2017-11-03"),
    ("u3", 1, 4, "2017-11-04"), ("u3", 2, -4, "2017-11-04"), ("u4", 1, 7, "2017-10-31"),
]
SCHEMA = "userid string, category int, click int, data_dt string"
ALL_STATS = [("sum", "sum"), ("mean", "mean"), ("rate", "rate"), ("concat", "concat"), ("per", "percentile")]


def spec(tasks, factor=1.0, as_of="2017-11-04", dimension="category", keys=("userid",), binned=False,
         probabilities=None):
    ts = tuple(Task(n, "click", s, **({"probabilities": probabilities} if probabilities else {}))
               for n, s in tasks)
    return FeatureSpec(keys=keys, range=DateRange("data_dt", "2017-11-01", factor, as_of),
                       calculators=(Calculator(dimension, ts, binned=binned),)).validate()


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, SCHEMA)


def by_user(df):
    return {r.userid: r for r in df.collect()}


def test_statistics_of_hand_worked_rows(events):
    got = by_user(feature_calculator(events, spec(ALL_STATS)))
    assert set(got) == {"u1", "u2", "u3"}
    assert [got[u].sum for u in ("u1", "u2", "u3")] == [16.0, 0.0, 0.0]
    assert got["u1"].mean == pytest.approx(16 / 3) and got["u2"].mean == 0.0
    assert got["u1"].rate == {1: 0.1875, 2: 0.3125, 10: 0.5}
    assert got["u2"].rate == {2: 0.0}
    assert got["u3"].rate == {1: 4.0, 2: -4.0}
    assert got["u1"].concat == {1: 3.0, 2: 5.0, 10: 8.0}
    assert got["u1"].per == [5.0] * 5 + [8.0] * 5
    assert got["u2"].per == [0.0] * 10 and got["u3"].per == [4.0] * 10


def test_compatibility_percentiles(events):
    probs = tuple(Fraction(k, 1000) for k in range(1, 11))
    got = by_user(feature_calculator(events, spec([("per", "percentile")], probabilities=probs)))
    assert got["u1"].per == [5.0] * 10


def test_percentile_rank_rule_differs_from_percentile_disc(spark):
    df = spark.createDataFrame([("u", c, c, "2017-11-02") for c in (1, 2, 3, 4)], SCHEMA)
    got = by_user(feature_calculator(df, spec([("per", "percentile")])))
    assert got["u"].per == [2.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 4.0, 4.0]


def test_decay_applies_weights(events):
    got = by_user(feature_calculator(events, spec([("sum", "sum")], factor=0.5)))
    assert [got[u].sum for u in ("u1", "u2", "u3")] == [12.0, 0.0, 0.0]
    plain = by_user(feature_calculator(events, spec([("sum", "sum")], factor=1.0)))
    assert plain["u1"].sum == 16.0


def test_invalid_specs_fail_before_reading():
    with pytest.raises(ValueError, match="unknown stat"):
        spec([("x", "median")])
    with pytest.raises(ValueError, match="repeats task"):
        spec([("x", "sum"), ("x", "mean")])
    with pytest.raises(ValueError, match="positive"):
        spec([("x", "sum")], factor=0.0)
    two = Calculator("category", (Task("a", "click", "sum"),))
    with pytest.raises(ValueError, match="calculator names repeat"):
        FeatureSpec(keys=("userid",), calculators=(two, two)).validate()


def test_toml_spec_round_trip():
    text = """
[Group]
    table = "t"
    column = ["userid", "device"]
[Range]
    column = "data_dt"
    end = "2017-11-01"
    factor = 0.9
    as_of = "2017-11-04"
[[Calculator]]
    dimension = "amount"
    split = "10"
    [[Calculator.task]]
        column = "click"
        name = "s"
        stat = "sum"
"""
    s = FeatureSpec.from_toml(text)
    assert s.keys == ("userid", "device") and s.range.decays and s.calculators[0].binned
    assert s.columns() == ["userid", "device", "data_dt", "amount", "click"]


@pytest.mark.parametrize("values,bins", [
    ([0, 5, 10, 10.01, 100], [0, 0, 0, 1, 9]),
    ([-50, -5, 0, 5, 50], [0, 4, 4, 5, 9]),
    ([7, 7], [0, 0]),
])
def test_equal_width_bins_keep_every_value(spark, values, bins):
    df = spark.createDataFrame([(float(v),) for v in values], "amount double")
    edges = fit_edges(df, "amount", 10)
    got = [r.b for r in df.select(bin_of("amount", edges).alias("b")).collect()]
    assert got == bins


def test_edges_round_half_away_on_shortest_text(spark):
    df = spark.createDataFrame([(0.0,), (10.05,)], "amount double")
    edges = fit_edges(df, "amount", 10)
    assert edges[1] == 1.01 and edges[10] == 10.05


def test_rendered_text(events):
    feats = feature_calculator(events, spec([("sum", "sum"), ("mean", "mean"), ("rate", "rate"),
                                             ("per", "percentile")]))
    got = by_user(render_feature_text(feats))
    assert (got["u1"].sum, got["u1"].mean) == ("16.0", "5.3333")
    assert got["u1"].rate == "1:0.1875,2:0.3125,10:0.5000"
    assert got["u1"].per == "5.0,5.0,5.0,5.0,5.0,8.0,8.0,8.0,8.0,8.0"
    assert (got["u2"].mean, got["u2"].rate) == ("0.0000", "2:0.0000")


def test_rendering_of_entities_without_cells(spark):
    df = spark.createDataFrame([("u", None, 3, "2017-11-02")], SCHEMA)
    feats = feature_calculator(df, spec([("sum", "sum"), ("mean", "mean"), ("rate", "rate"),
                                         ("per", "percentile")]))
    r = render_feature_text(feats).first()
    assert (r.sum, r.mean, r.rate, r.per) == ("0.0", "NaN", "", ",".join(["0.0"] * 10))


def test_nulls(spark):
    # Made-up rows: null key, null measure, null dimension.
    df = spark.createDataFrame([(None, 1, 5, "2017-11-02"), ("u", 1, None, "2017-11-02"),
                                ("u", None, 9, "2017-11-02"), ("u", 2, 1, "2017-11-02")], SCHEMA)
    got = by_user(feature_calculator(df, spec(ALL_STATS)))
    assert set(got) == {"u"}
    assert got["u"].concat == {1: 0.0, 2: 1.0} and got["u"].sum == 1.0 and got["u"].mean == 0.5


def test_composite_keys(spark, events):
    df = events.withColumn("device", F.when(F.col("category") == 1, "ios").otherwise("web"))
    got = feature_calculator(df, spec([("sum", "sum")], keys=("userid", "device"))).collect()
    assert {(r.userid, r.device): r.sum for r in got} == {
        ("u1", "ios"): 3.0, ("u1", "web"): 13.0, ("u2", "web"): 0.0, ("u3", "ios"): 4.0, ("u3", "web"): -4.0}


@pytest.fixture(scope="module")
def random_log(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        user = "hot" if rnd.random() < 0.3 else f"u{rnd.randint(0, 150)}"
        cat = rnd.choice([None, -1] + list(range(40)))
        click = rnd.choice([None, 0, -2] + list(range(1, 30)))
        rows.append((user, cat, click, f"2017-11-0{rnd.randint(1, 9)}"))
    return spark.createDataFrame(rows, SCHEMA)


def test_properties_on_a_random_log(random_log):
    s = spec(ALL_STATS)
    got = by_user(feature_calculator(random_log, s))
    by_dim = by_user(feature_calculator(random_log, spec(ALL_STATS, dimension="data_dt")))
    for u, r in got.items():
        if r.sum != 0:
            assert sum(r.rate.values()) == pytest.approx(1.0)
        assert r.per == sorted(r.per)
        if r.concat:
            assert r.per[-1] == max(r.concat.values())
            assert sum(r.concat.values()) == pytest.approx(r.sum)
    assert {u: r.sum for u, r in by_dim.items()} == pytest.approx(
        {u: sum(by_dim[u].concat.values()) for u in by_dim})


def test_results_do_not_depend_on_partitioning(random_log):
    s = spec(ALL_STATS)
    a = sorted(feature_calculator(random_log, s).collect())
    b = sorted(feature_calculator(random_log.repartition(13, "category"), s).collect())
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_pushes_cutoff_and_prunes_columns(spark, sf001):
    from cellforge.plans import features as fq
    plan = _plan(fq.user_category_click_rate(spark, sf001))
    assert "GreaterThan(data_dt,2026-07-31)" in plan
    assert "ReadSchema: struct<userid:string,category:int,click:int,data_dt:string>" in plan


def test_more_tasks_or_calculators_add_no_exchange(spark, sf001):
    from cellforge.plans import features as fq
    log = fq.click_log(spark, sf001)
    one = fq.click_spec("category", [("s", "click", "sum")])
    many = fq.click_spec("category", [("s", "click", "sum"), ("m", "click", "mean"), ("r", "click", "rate"),
                                      ("p", "click", "percentile"), ("c", "click", "concat")])
    n_one = _plan(feature_calculator(log, one)).count("Exchange")
    n_many = _plan(feature_calculator(log, many)).count("Exchange")
    n_two_calcs = _plan(all_features(log, fq.shop_spec())).count("Exchange")
    assert n_one == n_many == n_two_calcs == 2
    for p in (_plan(feature_calculator(log, many)), _plan(all_features(log, fq.shop_spec()))):
        assert "Python" not in p and "ArrowEval" not in p


def test_window_and_list_percentiles_agree(random_log):
    # Percentile alone ranks cells with a window; beside a rate it reads the sorted cell list.
    alone = by_user(feature_calculator(random_log, spec([("per", "percentile")])))
    listed = by_user(feature_calculator(random_log, spec([("per", "percentile"), ("rate", "rate")])))
    assert {u: r.per for u, r in alone.items()} == {u: r.per for u, r in listed.items()}


def _java_double_text(x: float) -> str:
    """Double.toString for the values in these tables: plain between 1e-3 and 1e7, else scientific."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(float(x))
        return r if ("." in r or "e" in r) else r + ".0"
    exp = int(f"{x:.17e}".split("e")[1])
    return f"{repr(float(x) / 10 ** exp)}E{exp}"


def _four(x) -> str:
    from decimal import ROUND_HALF_UP, Decimal
    if x is None:
        return "NaN"
    q = Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return str(q) if q != 0 else "0.0000"


def test_rendered_text_matches_exact_formatting_on_a_table(spark, sf001):
    from cellforge.plans import features as fq
    feats = feature_calculator(fq.click_log(spark, sf001), fq.click_spec(
        "category", [("sum", "click", "sum"), ("mean", "click", "mean"), ("rate", "click", "rate"),
                     ("per", "click", "percentile")]))
    typed = {r.userid: r for r in feats.collect()}
    text = {r.userid: r for r in render_feature_text(feats).collect()}
    assert set(typed) == set(text)
    for u, r in typed.items():
        t = text[u]
        assert t.sum == _java_double_text(r.sum)
        assert t.mean == _four(r.mean)
        assert t.rate == ",".join(f"{k}:{_four(v)}" for k, v in sorted(r.rate.items()))
        assert t.per == ",".join(_java_double_text(v) for v in r.per)
