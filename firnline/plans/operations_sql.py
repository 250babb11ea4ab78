"""Reference SQL (DuckDB dialect) of the crowding and catalogue jobs and of recommendations by shared visitors."""

from firnline.plans.flat_sql import VALID_ITEMS_CTE
from firnline.plans.slopes_sql import ACTIVITY_CTE, VALID_SLOPES_CTE, VISITS_CTE

REGION_CROWDING_SQL = "WITH " + ACTIVITY_CTE + "," + VALID_SLOPES_CTE + """,
stays AS (
  SELECT s.region_id, CAST(a."start" AS DATE) AS day, a.persona_guid, a."start" AS b, a."end" AS e
  FROM activity a JOIN valid_slopes s ON s.pid = a.id
  WHERE s.region_id IS NOT NULL AND a."end" > a."start"
),
instants AS (SELECT DISTINCT region_id, day, b AS instant FROM stays),
present AS (
  SELECT i.region_id, i.day, i.instant, count(DISTINCT s.persona_guid) AS n
  FROM instants i JOIN stays s ON s.region_id = i.region_id AND s.day = i.day AND s.b <= i.instant AND i.instant < s.e
  GROUP BY ALL
),
peaks AS (
  SELECT region_id, day, max(n) AS peak, arg_min(instant, (-n, instant)) AS peak_from FROM present GROUP BY ALL
)
SELECT region_id, day, count(DISTINCT persona_guid) AS visitors, any_value(peak) AS peak, any_value(peak_from) AS peak_from
FROM stays JOIN peaks USING (region_id, day) GROUP BY region_id, day"""

_PAIRS = [("name", "NULLIF(f.name, '')", "NULLIF(s.name, '')"),
          ("drop", "f.altitude_from - f.altitude_to", "s.height_difference"), ("length", "f.length", "s.length"),
          ("duration", "f.duration", "s.duration"), ("difficulty", "NULLIF(f.slope_cat, '')", "NULLIF(s.difficulty, '')"),
          ("colour", 'NULLIF(f."slopeType", \'\')', "NULLIF(s.slope_type, '')"),
          ("region", 'CAST(f."regionId" AS VARCHAR)', "NULLIF(s.region_id, '')")]
_CHANGED = "list_filter([" + ", ".join(
    f"CASE WHEN {old} IS DISTINCT FROM {new} THEN '{name}' END" for name, old, new in _PAIRS) + "], lambda x: x IS NOT NULL)"

RECONCILE_CATALOGS_SQL = "WITH " + VALID_ITEMS_CTE + "," + VALID_SLOPES_CTE + f"""
SELECT f.pid, f.rid, CASE WHEN s.pid IS NULL THEN 'flat_only' WHEN len({_CHANGED}) = 0 THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN s.pid IS NULL THEN CAST([] AS VARCHAR[]) ELSE {_CHANGED} END AS changed
FROM valid_items f LEFT JOIN valid_slopes s ON s.pid = f.pid WHERE f.pid IS NOT NULL
UNION ALL
SELECT pid, NULL, 'json_only', CAST([] AS VARCHAR[]) FROM valid_slopes
WHERE pid NOT IN (SELECT pid FROM valid_items WHERE pid IS NOT NULL)"""

RECOMMEND_COVISITED_SQL = VISITS_CTE + """,
users AS (SELECT pid, count(*) AS n FROM seen GROUP BY pid),
alike AS (
  SELECT a.pid AS a, b.pid AS b, count(*) / sqrt(any_value(ua.n) * any_value(ub.n)) AS s
  FROM seen a JOIN seen b ON a.persona_guid = b.persona_guid AND a.pid <> b.pid
  JOIN users ua ON ua.pid = a.pid JOIN users ub ON ub.pid = b.pid GROUP BY a.pid, b.pid
),
scored AS (
  SELECT v.persona_guid, k.b AS pid, sum(k.s) AS score FROM seen v JOIN alike k ON k.a = v.pid
  WHERE NOT EXISTS (SELECT 1 FROM seen o WHERE o.persona_guid = v.persona_guid AND o.pid = k.b)
  GROUP BY v.persona_guid, k.b
)
SELECT persona_guid, row_number() OVER (PARTITION BY persona_guid ORDER BY round(score, 6) DESC, pid) AS rank, pid, score
FROM scored QUALIFY rank <= 3"""
