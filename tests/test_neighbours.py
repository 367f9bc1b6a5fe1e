"""Exact top-k partners against brute force over every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from autoscope.operators.neighbours import RIGHT_BITS, _sorted_blocks, _with_needed, top_k_partners


def brute(ids, vecs, k, metric, include_self=True, right_ids=None, right_vecs=None):
    rids = ids if right_ids is None else right_ids
    rvecs = vecs if right_vecs is None else right_vecs
    out = {}
    for i, a in zip(ids, vecs):
        na = 0.0
        for x in a:
            na = na + x * x
        na = na ** 0.5
        cands = []
        for j, b in zip(rids, rvecs):
            if not include_self and i == j:
                continue
            d = 0.0
            nb = 0.0
            for x, y in zip(a, b):
                d = d + x * y
            for y in b:
                nb = nb + y * y
            nb = nb ** 0.5
            if metric == "dot":
                s = d
            elif metric == "sum_norm":
                s = None if na + nb == 0 else d / (na + nb)
            else:
                s = None if na * nb == 0 else d / (na * nb)
            if s is not None:
                cands.append((s, j))
        cands.sort(key=lambda t: (-t[0], -t[1]))
        out[i] = cands[:k]
    return out


def vectors(seed, n=120, dim=6):
    rng = np.random.default_rng(seed)
    v = rng.integers(0, 6, size=(n, dim)).astype(float)
    v[rng.random(n) < 0.3] *= 0.5  # shorter vectors
    v[:3] = 0.0  # odd rows: zero vectors
    v[3] = v[4]  # an exact tie
    v[5] = -v[6]  # opposite directions
    return list(range(10, 10 + n)), [list(map(float, r)) for r in v]


@pytest.mark.parametrize(
    "metric,include_self", [("sum_norm", True), ("sum_norm", False), ("cosine", True), ("dot", True)]
)
def test_top_k_equals_brute_force(spark, metric, include_self):
    ids, vecs = vectors(7)
    df = spark.createDataFrame(list(zip(ids, vecs)), "item_id bigint, features array<double>")
    got = top_k_partners(df, k=5, metric=metric, include_self=include_self, block=50).collect()
    want = brute(ids, vecs, 5, metric, include_self)
    got_map = {}
    for r in got:
        got_map.setdefault(r["id"], []).append((r["rank"], r["partner_id"], r["score"]))
    for i in ids:
        exp = want[i]
        g = sorted(got_map.get(i, []))
        assert [p for _, p, _ in g] == [j for _, j in exp], (i, g, exp)
        assert [s for _, _, s in g] == pytest.approx([s for s, _ in exp])


def test_two_sided_dot(spark):
    uids, uvecs = vectors(3, n=40)
    iids, ivecs = vectors(4, n=90)
    users = spark.createDataFrame(list(zip(uids, uvecs)), "user_id bigint, features array<double>")
    items = spark.createDataFrame(list(zip(iids, ivecs)), "item_id bigint, features array<double>")
    got = top_k_partners(users, items, k=5, metric="dot", id_col="user_id", right_id_col="item_id", block=16).collect()
    want = brute(uids, uvecs, 5, "dot", right_ids=iids, right_vecs=ivecs)
    got_map = {}
    for r in got:
        got_map.setdefault(r["id"], []).append((r["rank"], r["partner_id"]))
    for u in uids:
        assert [p for _, p in sorted(got_map.get(u, []))] == [j for _, j in want[u]]


def test_worked_example(spark):
    # Items 1=(1,0), 2=(3,4), 3=(0,2), 4=(4,0).
    df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 2.0]), (4, [4.0, 0.0])], "item_id bigint, features array<double>"
    )
    s = top_k_partners(df, k=5, metric="sum_norm").where("id = 1").orderBy("rank").collect()
    assert [r["partner_id"] for r in s] == [4, 2, 1, 3]
    assert [r["score"] for r in s] == pytest.approx([0.8, 0.5, 0.5, 0.0])
    c = top_k_partners(df, k=5, metric="cosine").where("id = 1").orderBy("rank").collect()
    assert [r["partner_id"] for r in c] == [4, 1, 2, 3]


def test_long_vectors_and_mixed_lengths(spark):
    rng = np.random.default_rng(1)
    vecs = [list(map(float, v)) for v in rng.normal(size=(60, 20))]
    df = spark.createDataFrame(list(enumerate(vecs)), "item_id bigint, features array<double>")
    got = {}
    for r in top_k_partners(df, k=5, metric="dot", block=25).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append(r["partner_id"])
    want = brute(range(60), vecs, 5, "dot")
    assert got == {i: [j for _, j in want[i]] for i in range(60)}
    mixed = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "item_id bigint, features array<double>")
    with pytest.raises(Exception, match="same length"):
        top_k_partners(mixed).collect()


@pytest.mark.parametrize("metric", ["dot", "sum_norm", "cosine"])
def test_many_blocks_equal_brute_force_and_few_are_searched(spark, metric):
    rng = np.random.default_rng(5)
    n = 4000
    # Lengths differ a hundredfold; for the cosine, directions are spread over a plane.
    vecs = rng.normal(size=(n, 2 if metric == "cosine" else 5)) * np.exp(rng.normal(size=(n, 1)) * 1.5)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "item_id bigint, features array<double>")
    found = top_k_partners(df, k=5, metric=metric, block=4).toPandas().sort_values(["id", "rank"])
    norms = np.linalg.norm(vecs, axis=1)
    scores = vecs @ vecs.T
    if metric != "dot":
        scores /= norms[:, None] + norms if metric == "sum_norm" else norms[:, None] * norms
    assert len(found) == 5 * n
    assert np.allclose(found["score"].to_numpy().reshape(n, 5), -np.sort(-scores, axis=1)[:, :5])

    vectors = df.select(F.col("item_id").alias("id"), F.col("features").alias("vec"))
    blocks = _sorted_blocks(vectors, metric, 4)
    planned = _with_needed(blocks, blocks, 5, metric)
    groups = blocks.select(F.shiftright("block", RIGHT_BITS)).distinct().count()
    searched = planned.agg(F.avg(F.size("needed"))).first()[0]
    assert groups >= 10 and searched < groups / 2, (groups, searched)


@pytest.mark.parametrize("metric", ["dot", "sum_norm", "cosine"])
def test_few_pairs_are_scored_exactly_and_none_of_the_best_is_missed(monkeypatch, metric):
    from autoscope.operators import neighbours as N

    rng = np.random.default_rng(8)
    # Small whole numbers give many ties, and some vectors without a length.
    own, others = (rng.integers(-2, 4, (n, 3)).astype(float) for n in (300, 500))
    if metric == "cosine":
        own, others = own[own.any(axis=1)], others[others.any(axis=1)]
    ids, partners = np.arange(len(own)), np.arange(len(others))
    every = N._scores(np.repeat(own, len(others), 0), np.tile(others, (len(own), 1)), metric).reshape(len(own), -1)
    every[ids, ids] = -np.inf
    fifth = np.sort(every, axis=1)[:, -5]
    scored, exact = [], N._scores
    monkeypatch.setattr(N, "_scores", lambda a, b, m: scored.append(len(a)) or exact(a, b, m))
    for least in (np.full(len(own), -np.inf), fifth):
        row, partner, score = N._ranked(*N._best(own, others, ids, partners, least, 5, metric, False), 5)
        order = np.lexsort((np.broadcast_to(-partners, every.shape), -every))[:, :5]
        assert (partner.reshape(-1, 5) == order).all()
        assert (score == every[row, partner]).all()
    assert sum(scored) < every.size / 2
