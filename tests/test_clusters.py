"""Cluster weights, seeded draws and cluster recommenders against plain Python on a small hand-made catalogue."""

from collections import Counter
from hashlib import md5

import pytest

from firnline.plans import clusters
from tests.conftest import spark

CLUSTER = {1: 0, 2: 0, 3: 1, 4: 1, 5: 0, 6: 2, 7: 0, 8: 1, 9: 0}
REGION = {1: "1", 2: "2", 3: "2", 4: "2", 5: "1", 6: "3", 7: "1", 8: "2", 9: "2"}
# Users with a tie between clusters, with repeated visits, with one visit, and with none of a known slope.
VISITS = [("A", 1), ("A", 3), ("B", 3), ("B", 3), ("B", 3), ("B", 6), ("B", 2), ("C", 6), ("D", 99), ("A", 99)]
COUNTS = Counter((user, CLUSTER[pid]) for user, pid in VISITS if pid in CLUSTER)
USERS = {user: {c: n for (u, c), n in COUNTS.items() if u == user} for user in "ABC"}
USUAL = {"A": "1", "B": "2", "C": "3"}


def draw(*keys):
    return int(md5(":".join(map(str, keys)).encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.fixture
def catalogue(spark, monkeypatch):
    inputs = clusters.ClusterInputs(spark, "")
    vars(inputs).update(
        labels=spark.createDataFrame(list(CLUSTER.items()), "pid bigint, cluster_id int"),
        slopes=spark.createDataFrame(list(REGION.items()), "pid bigint, region_id string"),
        activity=spark.createDataFrame(VISITS, "persona_guid string, id bigint"))
    monkeypatch.setattr(clusters, "ClusterInputs", lambda *_: inputs)


def most(weights):
    return min(weights, key=lambda c: (-weights[c], c))


def test_affinity_and_dominant_cluster(spark, catalogue):
    found = {(r.persona_guid, r.cluster_id): (r.visits, r.prob) for r in clusters.cluster_affinity(spark, "").collect()}
    assert found == {(u, c): (n, n / len(USERS[u])) for (u, c), n in COUNTS.items()}
    best = {r.persona_guid: (r.cluster_id, r.visits) for r in clusters.dominant_cluster(spark, "").collect()}
    assert best == {"A": (0, 1), "B": (1, 3), "C": (2, 1), None: (1, 4)}


@pytest.mark.parametrize("seed", [1, 7])
def test_draws_of_clusters(spark, catalogue, seed):
    plain = {u: {c: n / len(w) * draw(seed, u, c) for c, n in w.items()} for u, w in USERS.items()}
    fair = {u: {c: draw(seed, u, c) ** (sum(w.values()) / n) for c, n in w.items()} for u, w in USERS.items()}
    for proportional, scores in ((False, plain), (True, fair)):
        found = {r.persona_guid: r for r in clusters.weighted_choice(spark, "", seed, proportional).collect()}
        assert {u: r.cluster_id for u, r in found.items()} == {u: most(s) for u, s in scores.items()}
        assert all(r.score == pytest.approx(max(scores[u].values())) for u, r in found.items())
    rows = clusters.cumulative_cluster_weights(spark, "", pos_seed=3, seed=seed).orderBy("persona_guid", "position").collect()
    expected = []
    for user, scores in plain.items():
        total = 0
        for place, c in enumerate(sorted(scores, key=lambda c: (draw(3, user, c), c)), 1):
            total += scores[c]
            expected.append((user, place, c, pytest.approx(total)))
    assert [tuple(r) for r in rows] == expected


@pytest.mark.parametrize("exclude, usual_region", [("any_user", False), ("own", False), ("none", True)])
def test_slopes_of_the_dominant_cluster(spark, catalogue, exclude, usual_region):
    found = clusters.recommend_cluster(spark, "", n=2, seed=5, exclude=exclude, usual_region=usual_region)
    expected = set()
    for user, weights in USERS.items():
        gone = {pid for u, pid in VISITS if exclude == "any_user" or exclude == "own" and u == user}
        left = [p for p, c in CLUSTER.items() if c == most(weights) and p not in gone and (not usual_region or REGION[p] == USUAL[user])]
        ranked = sorted(left, key=lambda p: (draw(5, user, p), p))[:2]
        expected |= {(user, place, pid, most(weights)) for place, pid in enumerate(ranked, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_slopes_of_the_pooled_cluster(spark, catalogue):
    for unseen, left in ((True, [4, 8]), (False, [3, 4, 8])):
        found = clusters.recommend_cluster_pooled(spark, "", n=2, seed=5, not_skied_only=unseen).collect()
        assert {(r["rank"], r.pid) for r in found} == set(enumerate(sorted(left, key=lambda p: (draw(5, p), p))[:2], 1))
