"""SQL-callable versions of the slope feature builder and the centroid recommender.

``register_slope_features`` creates the scalar SQL function
``slope_features(height_difference, length, duration, difficulty, slope_type)``
with the catalogue maxima inlined as constants.

``register_recommend`` creates two table functions with the same options:
``recommend(guid, not_skied_only => true, usual_region => false,
num_recommendations => 3)`` for one user, and, for any table of users' visits,
``recommend_users(TABLE(visits) PARTITION BY persona_guid, ...)``. The second
gets each user's visits as one partition and compares the user's mean vector with
a catalogue that travels with the function; catalogues beyond ``MOST_SLOPES``
need the DataFrame job ``recommend_centroid``, which returns the same rows.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firnline.operators import features
from firnline.plans.inputs import DIM, SlopeInputs


def register_slope_features(spark: SparkSession, slopes: DataFrame,
                            name: str = "slope_features") -> str:
    m = features.slope_maxima(slopes).first().asDict()
    body = features.slope_vector_sql_body(m)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(height_difference INT, length INT, "
        f"duration INT, difficulty STRING, slope_type STRING) RETURNS ARRAY<DOUBLE> "
        f"RETURN {body}")
    return name


def feature_sql_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of the valid slopes computed by calling the SQL function."""
    inp = SlopeInputs(spark, base_dir)
    view = f"valid_slopes_{uuid.uuid4().hex[:8]}"
    inp.slopes.createOrReplaceTempView(view)
    fn = register_slope_features(spark, inp.slopes)
    return spark.sql(
        f"SELECT pid, {fn}(height_difference, length, duration, difficulty, slope_type) "
        f"AS metric_data FROM {view}")


MOST_SLOPES = 200_000           # about 15 MB; the catalogue is sent to every task


def _user_recommender(slopes: list[Row]) -> type:
    """Handler class of ``recommend_users`` over ``(pid, metric_data, region_id, seen)`` rows in pid order."""
    pids = np.array([r["pid"] for r in slopes], np.int64)
    vectors = np.array([r["metric_data"] for r in slopes], float).reshape(-1, DIM)
    regions = np.array([r["region_id"] for r in slopes], object)
    seen_by_anyone = np.array([r["seen"] for r in slopes], bool)

    class RecommendUsers:
        def __init__(self) -> None:
            self.user, self.total, self.visits, self.regions, self.options = None, np.zeros(DIM), 0, Counter(), None

        def eval(self, visit: Row, not_skied_only: bool = True, usual_region: bool = False,
                 num_recommendations: int = 3) -> None:
            self.user, self.options = visit["persona_guid"], (not_skied_only, usual_region, num_recommendations)
            at = int(np.searchsorted(pids, visit["pid"]))
            if at < len(pids) and pids[at] == visit["pid"]:
                self.total += vectors[at] * visit["visits"]
                self.visits += visit["visits"]
                if regions[at] is not None:
                    self.regions[regions[at]] += 1

        def terminate(self) -> Iterator[tuple[str, int, int]]:
            if not self.visits:
                return
            not_skied_only, usual_region, most = self.options
            allowed = ~seen_by_anyone if not_skied_only else np.ones(len(pids), bool)
            if usual_region:
                usual = min(self.regions, key=lambda r: (-self.regions[r], r), default=None)
                allowed = allowed & (regions == usual) & (usual is not None)
            away = np.sqrt(((vectors[allowed] - self.total / self.visits) ** 2).sum(axis=1)).round(6)
            for rank, at in enumerate(np.argsort(away, kind="stable")[:most]):
                yield self.user, rank + 1, int(pids[allowed][at])

    return RecommendUsers


def register_recommend(spark: SparkSession, inp: SlopeInputs, name: str = "recommend") -> str:
    """Create ``name`` and ``<name>_users`` over the current catalogue and visits; return the view of all visits."""
    tag = uuid.uuid4().hex[:8]
    inp.store_visits()
    slopes = inp.vectors.select("pid", "metric_data", "region_id").join(
        inp.seen_by_anyone().withColumn("seen", F.lit(True)), "pid", "left").na.fill(False, ["seen"])
    held = slopes.orderBy("pid").limit(MOST_SLOPES + 1).collect()
    if len(held) > MOST_SLOPES:
        raise ValueError(f"more than {MOST_SLOPES} slopes: use the job recommend_centroid")
    spark.udtf.register(f"{name}_users", F.udtf(_user_recommender(held), returnType="persona_guid string, rank int, pid bigint"))

    visits, centroids, catalogue, usual = (f"{v}_{tag}" for v in ("visits", "centroids", "slopes", "usual"))
    inp.seen.createOrReplaceTempView(visits)
    inp.centroids.select("persona_guid", "centroid").createOrReplaceTempView(centroids)
    slopes.createOrReplaceTempView(catalogue)
    inp.usual_region.select("persona_guid", "region_id").createOrReplaceTempView(usual)
    dist = " + ".join(f"pow(c.centroid[{i}] - v.metric_data[{i}], 2)" for i in range(DIM))
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(guid STRING, not_skied_only BOOLEAN DEFAULT true,
    usual_region BOOLEAN DEFAULT false, num_recommendations INT DEFAULT 3)
RETURNS TABLE (rank INT, pid BIGINT)
RETURN SELECT rank, pid FROM (
  SELECT v.pid, CAST(row_number() OVER (ORDER BY round(sqrt({dist}), 6), v.pid) AS INT) AS rank
  FROM {catalogue} v JOIN {centroids} c ON c.persona_guid = guid
  LEFT JOIN {usual} u ON u.persona_guid = guid
  WHERE (NOT not_skied_only OR NOT v.seen) AND (NOT usual_region OR v.region_id = u.region_id)
) WHERE rank <= num_recommendations""")
    return visits


def recommend_sql_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL table function called with defaults for every user with activity."""
    visits = register_recommend(spark, SlopeInputs(spark, base_dir))
    return spark.sql(f"SELECT * FROM recommend_users(TABLE({visits}) PARTITION BY persona_guid)")
