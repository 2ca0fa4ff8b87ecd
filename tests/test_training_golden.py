"""Training, scoring and cross-validation on the six-product export, against hand-derived numbers.

The expected values follow from the model's formulas worked out in matrix form for
mu=0.1, lam=0.5, gain=0.01, power=0.2 and three rounds.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkreg.operators import model as mdl
from linkreg.operators import validation as val
from linkreg.plans.common import derive
from tests.sample_catalog import sample_lines

PARAMS = dict(mu=0.1, lam=0.5, gain=0.01, power=0.2, max_iter=3)


@pytest.fixture(scope="module")
def derived(spark):
    return derive(sample_lines(spark))


def test_nodes(derived):
    nodes = {r["id"]: r for r in derived.nodes.collect()}
    assert sorted(nodes) == list("ABCDEF")
    hot = {k: [i for i, x in enumerate(r["features"][:11]) if x == 5.0] for k, r in nodes.items()}
    assert hot == {"A": [10], "B": [6], "C": [7], "D": [10], "E": [8], "F": [5]}
    assert nodes["E"]["label"] == pytest.approx(-0.00001)
    assert nodes["F"]["label"] == 0.0
    assert nodes["D"]["features"][11] == 4.5
    edges = sorted(tuple(r) for r in derived.edges.collect())
    assert ("A", "Z") in edges and len(edges) == 9


HISTORY = {
    (0, "outgoing"): [(1629, 9.0000000001), (8.680941, 0.260415), (0.7107440039, 0.2093576514)],
    (0, "exact"): [(1629, 9.0000000001), (8.680941, 0.260415), (0.7107440039, 0.2093576514)],
    (1, "outgoing"): [(800, 5.25), (4.520496, 0.13988), (0.5675363711, 0.0899326232)],
    (1, "exact"): [(800, 5.25), (4.957896, 0.13988), (0.5748332186, 0.0894147435)],
}


@pytest.mark.parametrize("fold,mode", sorted(HISTORY))
def test_history(derived, fold, mode):
    p = mdl.TrainParams(mode=mode, **PARAMS)
    hist = mdl.training_history(derived.nodes, derived.edges, p, fold).orderBy("iteration").collect()
    assert [r["iteration"] for r in hist] == [1, 2, 3]
    for row, (m, obj) in zip(hist, HISTORY[(fold, mode)]):
        assert row["max_sq_grad_norm"] == pytest.approx(m, rel=1e-6)
        assert row["objective"] == pytest.approx(obj, rel=1e-6)


def test_gradient_terms_entering_round_two(spark, derived):
    p = mdl.TrainParams(mode="outgoing", **{**PARAMS, "max_iter": 1})
    model = mdl.fit(derived.nodes, derived.edges, p, 1)
    v = mdl.training_nodes(derived.nodes, 1)
    obj = mdl.objective(v, derived.edges, model, 0.1, 0.5).collect()[0]
    assert obj["loss"] == pytest.approx(0.058, rel=1e-9)
    assert obj["ridge"] == pytest.approx(0.00998, rel=1e-9)
    assert obj["network"] == pytest.approx(0.0719, rel=1e-9)
    expected = {
        "outgoing": {"A": {6: -0.4, 7: -0.1, 10: -1.38, 11: -1.564}, "B": {6: 0.44, 10: -0.2, 11: 0.28}, "C": {7: -1.59, 11: -0.954}},
        "exact": {"A": {6: -0.4, 7: -0.05, 10: -1.48, 11: -1.614}, "B": {6: 0.44, 10: -0.2, 11: 0.28}, "C": {7: -1.54, 10: -0.1, 11: -1.004}},
    }
    for mode, want in expected.items():
        got = {r["id"]: r["grad"] for r in mdl.gradient(v, derived.edges, model, 0.1, 0.5, mode).collect()}
        for node, slots in want.items():
            for k in range(12):
                assert got[node][k] == pytest.approx(slots.get(k, 0.0), abs=1e-9), (mode, node, k)


@pytest.mark.parametrize("mode,sse1,cv", [("outgoing", 4.1624399732, 2.1499896750), ("exact", 4.1449364836, 2.1412379301)])
def test_cross_validate(derived, mode, sse1, cv):
    p = mdl.TrainParams(mode=mode, **PARAMS)
    rows = {r["fold"]: r for r in val.cross_validate(derived.nodes, derived.edges, p).collect()}
    assert rows[0]["sse"] == pytest.approx(0.1375393767, rel=1e-8)
    assert rows[1]["sse"] == pytest.approx(sse1, rel=1e-8)
    assert rows[0]["n_scored"] == 1 and rows[0]["n_test"] == 3
    assert rows[1]["n_scored"] == 1 and rows[1]["n_test"] == 3
    assert rows[0]["cv_error"] == pytest.approx(cv, rel=1e-8)


def test_max_iter_zero_and_large_epsilon(derived):
    zero = mdl.fit_one(derived.nodes, derived.edges, mdl.TrainParams(max_iter=0), 0)
    assert zero.history.count() == 0
    assert all(all(x == 0.0 for x in r["beta"]) for r in zero.model.collect())
    once = mdl.fit_one(derived.nodes, derived.edges, mdl.TrainParams(epsilon=1e6, **{k: v for k, v in PARAMS.items()}), 0)
    assert once.history.count() == 1


def test_one_fold_fails(spark, derived):
    with pytest.raises(ValueError):
        val.split_folds(derived.nodes.where(F.col("fold") == 0))


def test_duplicate_keys_fail(derived):
    doubled = derived.nodes.unionByName(derived.nodes.where(F.col("id") == "D"))
    with pytest.raises(ValueError):
        mdl.fit(doubled, derived.edges, mdl.TrainParams(max_iter=1), 0)
