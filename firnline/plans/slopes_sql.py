"""Reference SQL (DuckDB dialect) stating what the slope jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names. Tests run them in DuckDB and compare with the Spark
jobs. Shared steps are CTE text joined into the full queries.
"""

from firnline.functions.codes import colour_code_sql, difficulty_code_sql

# Catalogue pages flattened to one typed row per listed slope.
SLOPE_ROWS_CTE = """
slope_items AS (
  SELECT doc_id, unnest(from_json(json_extract(content, '$.items'), '["JSON"]')) AS it
  FROM catalog_docs WHERE name = 'piste_catalog'
),
slope_rows AS (
  SELECT doc_id::BIGINT AS doc_id, (it->>'$.state')::INT AS state, (it->>'$.rid')::BIGINT AS rid,
         (it->>'$.pid')::BIGINT AS pid, it->>'$.slopeType' AS slope_type,
         (it->>'$.skiresort.pid')::BIGINT AS ski_resort_pid, it->>'$.slopetype' AS difficulty,
         it->>'$.regionId' AS region_id, it->>'$.name.it' AS name,
         it->>'$.description.it' AS description, (it->>'$.data.length')::INT AS length,
         (it->>'$.data.altitude.start')::INT AS "start", (it->>'$.data.altitude.end')::INT AS "end",
         (it->>'$.data."height-difference"')::INT AS height_difference,
         NULLIF(it->>'$.duration', '')::INT AS duration,
         (it->>'$.location.lat')::DOUBLE AS latitude, (it->>'$.location.lon')::DOUBLE AS longitude
  FROM slope_items
)"""

# Valid slopes: complete rows, copies once, pids with conflicting rows dropped.
VALID_SLOPES_CTE = SLOPE_ROWS_CTE + """,
complete_slopes AS (
  SELECT DISTINCT state, rid, pid, slope_type, ski_resort_pid, difficulty, region_id, name,
         description, length, "start", "end", height_difference, duration, latitude, longitude
  FROM slope_rows
  WHERE "start" IS NOT NULL AND "end" IS NOT NULL AND duration IS NOT NULL
    AND height_difference IS NOT NULL AND length IS NOT NULL AND difficulty IS NOT NULL
    AND slope_type IS NOT NULL AND pid IS NOT NULL
),
valid_slopes AS (
  SELECT * FROM complete_slopes
  WHERE pid IN (SELECT pid FROM complete_slopes GROUP BY pid HAVING count(*) = 1)
)"""

SLOPE_VECTORS_CTE = VALID_SLOPES_CTE + f""",
slope_max AS (
  SELECT max(height_difference) AS md, max(length) AS ml, max(duration) AS mu FROM valid_slopes
),
slope_vectors AS (
  SELECT pid, region_id, [height_difference::DOUBLE / md, length::DOUBLE / ml,
          duration::DOUBLE / mu, ({difficulty_code_sql('difficulty')})::DOUBLE / 7.5,
          ({colour_code_sql('slope_type')})::DOUBLE / 10, 0.0] AS metric_data
  FROM valid_slopes, slope_max
)"""

# Track uploads: one upload per batch_id, one row per object element.
ACTIVITY_CTE = """
uploads_once AS (
  SELECT batch_id, any_value(persona_guid) AS persona_guid,
         any_value(slopes_and_lifts) AS slopes_and_lifts
  FROM track_batches GROUP BY batch_id
),
uploads_parsed AS (
  SELECT batch_id, persona_guid, TRY_CAST(slopes_and_lifts AS JSON) AS j FROM uploads_once
),
track_elems AS (
  SELECT batch_id, persona_guid, unnest(from_json(j, '["JSON"]')) AS e
  FROM uploads_parsed WHERE json_type(j) = 'ARRAY'
),
activity AS (
  SELECT batch_id::BIGINT AS batch_id, persona_guid,
         CASE WHEN regexp_full_match(e->>'$.id', '-?[0-9]+') THEN TRY_CAST(e->>'$.id' AS BIGINT) END AS id,
         e->>'$.skiAreaId' AS ski_area_id, e->>'$.type' AS type,
         TRY_CAST(regexp_replace(e->>'$.start', 'Z$', '') AS TIMESTAMP) AS "start",
         TRY_CAST(regexp_replace(e->>'$.end', 'Z$', '') AS TIMESTAMP) AS "end",
         TRY_CAST(e->>'$.distance' AS DOUBLE) AS distance,
         TRY_CAST(e->>'$.speed' AS DOUBLE) AS speed,
         TRY_CAST(e->>'$.completionPercentage' AS INT) AS completion_percentage
  FROM track_elems WHERE json_type(e) = 'OBJECT'
)"""

VISITS_CTE = "WITH " + ACTIVITY_CTE + "," + SLOPE_VECTORS_CTE + """,
slope_visits AS (
  SELECT a.persona_guid, v.pid, v.region_id, v.metric_data
  FROM activity a JOIN slope_vectors v ON a.id = v.pid
),
seen AS (
  SELECT persona_guid, pid, count(*) AS visits FROM slope_visits GROUP BY persona_guid, pid
),
centroids AS (
  SELECT persona_guid, [avg(metric_data[1]), avg(metric_data[2]), avg(metric_data[3]),
         avg(metric_data[4]), avg(metric_data[5]), avg(metric_data[6])] AS centroid,
         count(*) AS visits
  FROM slope_visits GROUP BY persona_guid
),
region_counts AS (
  SELECT s.persona_guid, v.region_id, count(*) AS items
  FROM seen s JOIN valid_slopes v USING (pid) WHERE v.region_id IS NOT NULL
  GROUP BY s.persona_guid, v.region_id
),
usual AS (
  SELECT persona_guid, region_id, items FROM (
    SELECT *, row_number() OVER (PARTITION BY persona_guid ORDER BY items DESC, region_id) AS rn
    FROM region_counts) WHERE rn = 1
)"""

FLATTEN_CATALOG_SQL = "WITH " + SLOPE_ROWS_CTE + " SELECT * FROM slope_rows"

FLATTEN_REGIONS_SQL = """
SELECT it->>'$.rid' AS region_id, it->>'$.name.it' AS name FROM (
  SELECT unnest(from_json(json_extract(content, '$.items'), '["JSON"]')) AS it
  FROM catalog_docs WHERE name = 'valley_list')
"""

VALIDATE_CATALOG_SQL = "WITH " + VALID_SLOPES_CTE + " SELECT * FROM valid_slopes"

ITEM_FEATURES_V2_SQL = "WITH " + SLOPE_VECTORS_CTE + " SELECT pid, metric_data FROM slope_vectors"

FLATTEN_ACTIVITY_SQL = "WITH " + ACTIVITY_CTE + " SELECT * FROM activity"

SEEN_ITEMS_SQL = VISITS_CTE + " SELECT * FROM seen"

USER_CENTROIDS_SQL = VISITS_CTE + " SELECT * FROM centroids"

USUAL_REGION_SQL = VISITS_CTE + " SELECT * FROM usual"

COUNT_DISTINCT_USERS_SQL = ("WITH " + ACTIVITY_CTE +
                            " SELECT count(DISTINCT persona_guid) AS users FROM activity")

SLOPES_PER_COLOUR_SQL = ("WITH " + VALID_SLOPES_CTE +
                         " SELECT slope_type, count(*) AS slopes FROM valid_slopes GROUP BY 1")

CATEGORY_PROFILE_SQL = "WITH " + VALID_SLOPES_CTE + """
SELECT difficulty, count(*) AS slopes, avg(height_difference) AS avg_drop,
       min(height_difference) AS min_drop, max(height_difference) AS max_drop,
       avg(length) AS avg_length, min(length) AS min_length, max(length) AS max_length
FROM valid_slopes GROUP BY difficulty"""

_DIST = " + ".join(f"(c.centroid[{i}] - v.metric_data[{i}]) ^ 2" for i in range(1, 7))

RECOMMEND_CENTROID_SQL = VISITS_CTE + f""",
scored AS (
  SELECT c.persona_guid, v.pid, sqrt({_DIST}) AS distance
  FROM centroids c, slope_vectors v
  WHERE v.pid NOT IN (SELECT pid FROM seen)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY persona_guid ORDER BY round(distance, 6), pid) AS rk
  FROM scored
)
SELECT persona_guid, rk::INT AS rank, pid, distance FROM ranked WHERE rk <= 3"""

RECOMMEND_CENTROID_REGIONAL_SQL = VISITS_CTE + f""",
scored AS (
  SELECT c.persona_guid, v.pid, sqrt({_DIST}) AS distance
  FROM centroids c JOIN usual u USING (persona_guid)
  JOIN slope_vectors v ON v.region_id = u.region_id
  WHERE v.pid NOT IN (SELECT pid FROM seen)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY persona_guid ORDER BY round(distance, 6), pid) AS rk
  FROM scored
)
SELECT persona_guid, rk::INT AS rank, pid, distance FROM ranked WHERE rk <= 3"""

RECOMMENDATION_DETAILS_SQL = RECOMMEND_CENTROID_SQL.replace(
    "SELECT persona_guid, rk::INT AS rank, pid, distance FROM ranked WHERE rk <= 3",
    """SELECT r.persona_guid, r.rk::INT AS rank, r.pid, s.name, s.difficulty, s.slope_type,
       s.region_id, s.length, s.height_difference, s.duration, r.distance
FROM ranked r JOIN valid_slopes s USING (pid) WHERE r.rk <= 3""")
