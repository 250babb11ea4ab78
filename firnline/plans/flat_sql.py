"""Reference SQL (DuckDB dialect) stating what the flat-catalogue jobs return."""

from firnline.functions.codes import colour_code_sql, difficulty_code_sql

FLAT_COLS = ("nr, name, altitude_from, altitude_to, length, lift_cat, lift_nr, lift_name, "
             "slope_cat, geoid, geom, rid, pid, number, duration, slopeType, regionId, skiline")

_TEXT = ["nr", "name", "lift_cat", "lift_nr", "lift_name", "slope_cat", "geoid", "geom",
         "number", "slopeType"]

# Flat rows with empty text read as NULL.
TYPED_FLAT_CTE = "typed_flat AS (SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" if c in _TEXT else c for c in FLAT_COLS.split(", ")
) + " FROM piste_flat)"

VALID_ITEMS_CTE = TYPED_FLAT_CTE + f""",
complete_items AS (
  SELECT DISTINCT {FLAT_COLS} FROM typed_flat
  WHERE altitude_from IS NOT NULL AND altitude_to IS NOT NULL AND length IS NOT NULL
    AND duration IS NOT NULL AND slope_cat IS NOT NULL AND slopeType IS NOT NULL
    AND regionId IS NOT NULL AND rid IS NOT NULL
),
valid_items AS (
  SELECT * FROM complete_items
  WHERE rid IN (SELECT rid FROM complete_items GROUP BY rid HAVING count(*) = 1)
),
flat_max AS (
  SELECT max(altitude_from - altitude_to) AS md, max(length) AS ml, max(duration) AS mu
  FROM typed_flat
),
item_vectors AS (
  SELECT rid, [(altitude_from - altitude_to)::DOUBLE / md, length::DOUBLE / ml,
          duration::DOUBLE / mu, ({difficulty_code_sql('slope_cat')})::DOUBLE / 3,
          ({colour_code_sql('slopeType')})::DOUBLE / 4, 0.0] AS vector
  FROM valid_items, flat_max
),
visits AS (
  SELECT guid, pid, make_timestamp(
           substr(data, 7, 4)::BIGINT, substr(data, 4, 2)::BIGINT, substr(data, 1, 2)::BIGINT,
           substr(data, 12, 2)::BIGINT, substr(data, 15, 2)::BIGINT, 0) AS visited_at
  FROM visit_log
  WHERE guid IS NOT NULL AND regexp_full_match(data, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
    AND TRY_STRPTIME(data, '%d/%m/%Y %H:%M') IS NOT NULL
),
matched_visits AS (
  SELECT v.guid, v.pid AS rid FROM visits v JOIN valid_items i ON v.pid = i.rid
)"""

VALIDATE_FLAT_CATALOG_SQL = "WITH " + VALID_ITEMS_CTE + f" SELECT {FLAT_COLS} FROM valid_items"

ITEM_FEATURES_V1_SQL = "WITH " + VALID_ITEMS_CTE + " SELECT rid, vector FROM item_vectors"

CLEAN_VISIT_LOG_SQL = "WITH " + VALID_ITEMS_CTE + " SELECT guid, pid, visited_at FROM visits"

VISITS_PER_DIFFICULTY_SQL = "WITH " + VALID_ITEMS_CTE + """
SELECT i.slope_cat, count(*) AS visits FROM matched_visits m JOIN valid_items i USING (rid)
GROUP BY i.slope_cat"""

ITEM_JSON_TEXT_SQL = "WITH " + VALID_ITEMS_CTE + """
SELECT rid, json_object('height_difference', altitude_from - altitude_to, 'length', length,
       'duration', duration, 'difficulty', slope_cat, 'slope_type', slopeType,
       'region_id', regionId)::VARCHAR AS json
FROM valid_items"""

_D = " + ".join(f"(a.vector[{i}] - b.vector[{i}]) ^ 2" for i in range(1, 7))

SIMILAR_ITEMS_DISTINCT_SQL = "WITH " + VALID_ITEMS_CTE + f""",
anchors AS (SELECT DISTINCT rid FROM matched_visits),
pairs AS (
  SELECT a.rid, b.rid AS rid_other, sqrt({_D}) AS distance
  FROM item_vectors a JOIN anchors USING (rid), item_vectors b WHERE a.rid <> b.rid
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY rid ORDER BY round(distance, 6)) AS rk FROM pairs
)
SELECT rid, rid_other, distance, rk::INT AS rank FROM ranked WHERE rk <= 3"""

SIMILAR_ITEMS_SQL = "WITH " + VALID_ITEMS_CTE + f""",
pairs AS (
  SELECT a.rid, b.rid AS rid_other, sqrt({_D}) AS distance
  FROM matched_visits m JOIN item_vectors a USING (rid), item_vectors b WHERE a.rid <> b.rid
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY rid ORDER BY round(distance, 6)) AS rk FROM pairs
)
SELECT r.rid, x.name, r.rid_other, y.name AS name_other,
       x.altitude_from - x.altitude_to AS height_diff,
       y.altitude_from - y.altitude_to AS height_diff_other, x.length, y.length AS length_other,
       x.slope_cat, y.slope_cat AS slope_cat_other, r.distance, r.rk::INT AS rank
FROM ranked r JOIN valid_items x ON x.rid = r.rid JOIN valid_items y ON y.rid = r.rid_other
WHERE r.rk <= 3"""

_P = " + ".join(f"(p.profile[{i}] - v.vector[{i}]) ^ 2" for i in range(1, 7))

RECOMMEND_CENTROID_POOLED_SQL = "WITH " + VALID_ITEMS_CTE + f""",
visited AS (SELECT v.vector FROM matched_visits m JOIN item_vectors v USING (rid)),
profile AS (
  SELECT [avg(vector[1]), avg(vector[2]), avg(vector[3]), avg(vector[4]), avg(vector[5]),
          avg(vector[6])] AS profile FROM visited HAVING count(*) > 0
),
scored AS (
  SELECT v.rid, sqrt({_P}) AS distance FROM item_vectors v, profile p
  WHERE v.rid NOT IN (SELECT rid FROM matched_visits)
)
SELECT (row_number() OVER (ORDER BY round(distance, 6), rid))::INT AS rank, rid, distance
FROM scored ORDER BY round(distance, 6), rid LIMIT 3"""

from firnline.plans.slopes_sql import VALID_SLOPES_CTE

CATALOG_MAXIMA_SQL = "WITH " + TYPED_FLAT_CTE + "," + VALID_SLOPES_CTE + """
SELECT 'flat' AS scope, max(altitude_from - altitude_to)::INT AS max_drop,
       max(length)::INT AS max_length, max(duration)::INT AS max_duration FROM typed_flat
UNION ALL
SELECT 'json', max(height_difference)::INT, max(length)::INT, max(duration)::INT
FROM valid_slopes"""
