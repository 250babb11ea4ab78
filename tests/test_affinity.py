"""Clusters by message passing."""

from firnline.plans import models
from tests.conftest import data_dir, spark


def test_every_exemplar_is_in_its_own_cluster(spark):
    found = {r.pid: r.cluster_id for r in models.affinity_propagation(spark, data_dir("sf0.001")).collect()}
    assert found and all(found[exemplar] == exemplar for exemplar in found.values())
