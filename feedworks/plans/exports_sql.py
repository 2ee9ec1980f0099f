"""Reference SQL (DuckDB dialect) for the jobs over the older export files.

Each constant states what one job returns, computed straight from the
``vehicle_exports`` table (one row per whole file) with DuckDB's JSON
functions, sharing no code with the Spark jobs.
"""

from __future__ import annotations

from feedworks.plans.vehicles_sql import ATTRIBUTES, TEXT_VEHICLES_SQL

_COLUMNS = ["Sent_VIN"] + [c for _, c in ATTRIBUTES]
_FIELDS = ", ".join(f"json_extract_string(rec, '$.{c}') AS {c}" for c in _COLUMNS)

# One row per record object of every export file, with its position.
EXPORT_RECORDS_SQL = f"""
WITH nd_lines AS (
  SELECT export_file, exported_at, unnest(regexp_split_to_array(content, '\\r?\\n')) AS l,
         generate_subscripts(regexp_split_to_array(content, '\\r?\\n'), 1) AS i
  FROM vehicle_exports WHERE lower(export_file) LIKE '%.ndjson'
),
nd AS (
  SELECT export_file, exported_at, row_number() OVER (PARTITION BY export_file ORDER BY i) - 1 AS position,
         CASE WHEN json_valid(l) THEN l::JSON END AS rec
  FROM nd_lines WHERE trim(l) <> ''
),
arr_files AS (
  SELECT export_file, exported_at, content::JSON AS doc FROM vehicle_exports
  WHERE lower(export_file) NOT LIKE '%.ndjson' AND json_valid(content)
),
arr AS (
  SELECT export_file, exported_at, i AS position, json_extract(doc, '$[' || i || ']') AS rec
  FROM arr_files, range(CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)::BIGINT ELSE 0 END) t(i)
),
recs AS (SELECT * FROM nd UNION ALL SELECT * FROM arr)
SELECT export_file, position::BIGINT AS position, exported_at, {_FIELDS}
FROM recs WHERE json_type(rec) = 'OBJECT'
"""

# The loaded table: every exported record.
VEHICLE_EXPORT_LOAD_SQL = f"SELECT export_file, position, {', '.join(_COLUMNS)} FROM ({EXPORT_RECORDS_SQL})"

# Freshest record per VIN: latest export, then greatest file name, then
# earliest position in the file.
EXPORT_LATEST_SQL = f"""
SELECT {', '.join(_COLUMNS)}, export_file, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Sent_VIN ORDER BY exported_at DESC, export_file DESC, position ASC) AS rn
  FROM ({EXPORT_RECORDS_SQL}) WHERE Sent_VIN IS NOT NULL AND Sent_VIN <> '') WHERE rn = 1
"""

_ATTRS = [c for _, c in ATTRIBUTES]
_DIFFS = " + ".join(f"(o.{c} IS DISTINCT FROM n.{c})::INTEGER" for c in _ATTRS)

# Old exports against today's parsed feed, per VIN.
EXPORT_FEED_DIFF_SQL = f"""
WITH o AS ({EXPORT_LATEST_SQL}), n AS ({TEXT_VEHICLES_SQL})
SELECT coalesce(o.Sent_VIN, n.Sent_VIN) AS Sent_VIN,
  CASE WHEN o.Sent_VIN IS NULL THEN 'new' WHEN n.Sent_VIN IS NULL THEN 'missing'
       WHEN {_DIFFS} = 0 THEN 'same' ELSE 'changed' END AS status,
  CASE WHEN o.Sent_VIN IS NOT NULL AND n.Sent_VIN IS NOT NULL THEN ({_DIFFS})::INTEGER END AS n_changed
FROM o FULL OUTER JOIN n ON o.Sent_VIN = n.Sent_VIN
"""

# Existing exported VINs kept as they are, plus today's VINs not among them.
VEHICLE_INCREMENTAL_MERGE_SQL = f"""
WITH o AS ({EXPORT_LATEST_SQL}), n AS ({TEXT_VEHICLES_SQL})
SELECT {', '.join(_COLUMNS)}, 'existing' AS origin FROM o
UNION ALL
SELECT {', '.join('n.' + c for c in _COLUMNS)}, 'incoming' FROM n WHERE n.Sent_VIN NOT IN (SELECT Sent_VIN FROM o)
"""
