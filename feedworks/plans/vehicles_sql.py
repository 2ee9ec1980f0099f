"""Reference SQL (DuckDB dialect) for the vehicle jobs.

Each constant states what one job returns, computed straight from the
``decode_lines`` and ``body_class_csv`` tables with DuckDB's JSON functions.
It shares no code with the Spark jobs, so comparing the two checks the
parsing rules end to end.
"""

from __future__ import annotations

# Characters Python's str.strip() removes (all Unicode whitespace), as code points.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199,
             8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
WS = "(" + "||".join(f"chr({c})" for c in _WS_CODES) + ")"

# Attribute name in the decode response -> column of the vehicles table.
ATTRIBUTES = [
    ("Manufacturer Name", "Manufacturer_Name"),
    ("Make", "Make"),
    ("Model", "Model"),
    ("Model Year", "Model_Year"),
    ("Trim", "Trim"),
    ("Vehicle Type", "Vehicle_Type_ID"),
    ("Body Class", "Body_Class_ID"),
    ("Base Price ($)", "Base_Price"),
    ("NCSA Make", "NCSA_Make"),
    ("NCSA Model", "NCSA_Model"),
]
_VEHICLE_COLUMNS = ["Sent_VIN"] + [c for _, c in ATTRIBUTES]

# Every response record of the feed (distinct lines only) with its position.
RECORDS_SQL = f"""
l AS (SELECT DISTINCT feed_file, line_no, received_at, line FROM decode_lines),
s AS (SELECT feed_file, line_no, received_at, trim(line, {WS}) AS s FROM l),
v AS (SELECT feed_file, line_no, received_at, s::JSON AS j FROM s WHERE s <> '' AND json_valid(s)),
e AS (
  SELECT feed_file, line_no, received_at, 0 AS element, j AS rec, 'object' AS shape FROM v WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT feed_file, line_no, received_at, i::INTEGER AS element, json_extract(j, '$[' || i || ']') AS rec,
         'array' AS shape
  FROM v, range(CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j)::BIGINT ELSE 0 END) t(i)
),
records AS (
  SELECT feed_file, line_no, received_at, element, shape,
         json_extract(rec, '$.SearchCriteria') AS sc, json_extract(rec, '$.Results') AS res
  FROM e WHERE json_type(rec) = 'OBJECT'
),
items AS (
  SELECT r.feed_file, r.line_no, r.element, i AS ord, json_type(it) AS item_type,
         json_extract(it, '$.Variable') AS var, json_extract(it, '$.Value') AS value_json
  FROM (SELECT *, unnest(CASE WHEN json_type(res) = 'ARRAY' THEN range(json_array_length(res)::BIGINT) ELSE [] END) AS i
        FROM records) r,
       LATERAL (SELECT json_extract(r.res, '$[' || r.i || ']') AS it)
)
"""

# Item value as text: absent -> absent_sql; JSON null -> NULL; string verbatim;
# anything else as its JSON text.
def _value(absent_sql: str) -> str:
    return (
        f"CASE WHEN value_json IS NULL THEN {absent_sql} WHEN json_type(value_json) = 'NULL' THEN NULL "
        "WHEN json_type(value_json) = 'VARCHAR' THEN json_extract_string(value_json, '$') "
        "ELSE value_json::VARCHAR END"
    )


def _typed(col: str, raw: str) -> str:
    if col in ("Model_Year", "Vehicle_Type_ID", "Body_Class_ID"):
        return f"CASE WHEN regexp_full_match({raw}, '[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END"
    if col == "Base_Price":
        t = f"trim({raw}, {WS})"
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'nan'::DOUBLE "
            f"WHEN regexp_full_match(lower({t}), '[+]?inf(inity)?') THEN 'inf'::DOUBLE "
            f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-inf'::DOUBLE END"
        )
    return raw


def _vehicles(key_sql: str, drop_sql: str, absent_sql: str, typed: bool, shape: str = "any") -> str:
    pivot = []
    for name, col in ATTRIBUTES:
        name_sql = name.replace("'", "''")
        raw = (
            f"coalesce(max(CASE WHEN variable = '{name_sql}' THEN val END), "
            f"CASE WHEN max(CASE WHEN variable = '{name_sql}' THEN 1 END) IS NULL THEN {absent_sql} END)"
        )
        pivot.append(f"{_typed(col, raw) if typed else raw} AS {col}")
    pivot_sql = ",\n    ".join(pivot)
    return f"""
WITH {RECORDS_SQL},
keyed AS (
  SELECT *, {key_sql} AS Sent_VIN FROM records WHERE json_type(sc) = 'VARCHAR'
),
kept AS (
  SELECT k.* FROM keyed k
  WHERE k.Sent_VIN IS NOT NULL AND k.Sent_VIN <> '' AND NOT ({drop_sql})
    AND {"TRUE" if shape == "any" else f"k.shape = '{shape}'"}
    AND NOT EXISTS (SELECT 1 FROM items b WHERE b.feed_file = k.feed_file AND b.line_no = k.line_no
                    AND b.element = k.element AND b.item_type = 'OBJECT' AND b.var IS NULL
                    AND {'FALSE' if typed else 'TRUE'})
    AND NOT EXISTS (SELECT 1 FROM items b WHERE b.feed_file = k.feed_file AND b.line_no = k.line_no
                    AND b.element = k.element AND b.item_type <> 'OBJECT' AND {'TRUE' if typed else 'FALSE'})
),
named AS (
  SELECT feed_file, line_no, element, json_extract_string(var, '$') AS variable, {_value("'\\u0000absent'")} AS v0,
         row_number() OVER (PARTITION BY feed_file, line_no, element, json_extract_string(var, '$')
                            ORDER BY ord DESC) AS rn
  FROM items WHERE item_type = 'OBJECT' AND json_type(var) = 'VARCHAR'
),
last_named AS (
  SELECT feed_file, line_no, element, variable,
         CASE WHEN v0 = '\\u0000absent' THEN {absent_sql} ELSE v0 END AS val,
         v0 = '\\u0000absent' AS absent_value
  FROM named WHERE rn = 1
),
pivoted AS (
  SELECT k.feed_file, k.line_no, k.element, k.received_at, k.Sent_VIN,
    {pivot_sql}
  FROM kept k LEFT JOIN last_named n USING (feed_file, line_no, element)
  GROUP BY k.feed_file, k.line_no, k.element, k.received_at, k.Sent_VIN
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Sent_VIN ORDER BY received_at, feed_file, line_no, element) AS pick
  FROM pivoted
)
SELECT {", ".join(_VEHICLE_COLUMNS)} FROM ranked WHERE pick = 1
"""


# Text profile: key is SearchCriteria without any 'VIN:' marker, stripped;
# drop a record with an object item lacking Variable; absent -> ''.
_TEXT_KEY = f"NULLIF(trim(replace(json_extract_string(sc, '$'), 'VIN:', ''), {WS}), '')"
TEXT_VEHICLES_SQL = _vehicles(key_sql=_TEXT_KEY, drop_sql="FALSE", absent_sql="''", typed=False)
# Text profile over array lines only.
TEXT_VEHICLES_ARRAY_LINES_SQL = _vehicles(
    key_sql=_TEXT_KEY, drop_sql="FALSE", absent_sql="''", typed=False, shape="array"
)

# Typed profile: key is the text between the first and second 'VIN:';
# Results must be absent or an array of objects; absent -> null.
_TYPED_KEY = (
    f"CASE WHEN contains(json_extract_string(sc, '$'), 'VIN:') THEN "
    f"NULLIF(trim(split_part(json_extract_string(sc, '$'), 'VIN:', 2), {WS}), '') END"
)
_TYPED_DROP = "res IS NOT NULL AND json_type(res) <> 'ARRAY'"
TYPED_VEHICLES_SQL = _vehicles(key_sql=_TYPED_KEY, drop_sql=_TYPED_DROP, absent_sql="NULL", typed=True)
# Typed profile over object lines only.
TYPED_VEHICLES_OBJECT_LINES_SQL = _vehicles(
    key_sql=_TYPED_KEY, drop_sql=_TYPED_DROP, absent_sql="NULL", typed=True, shape="object"
)

# Distinct VINs per model year, make and model of the text-profile vehicles.
MODEL_COUNTS_SQL = f"""
SELECT Model_Year, Make, Model, count(DISTINCT Sent_VIN) AS total_count
FROM ({TEXT_VEHICLES_SQL}) GROUP BY ALL
"""

# The ten largest groups; ties by the keys ascending, nulls first.
TOP_MODELS_SQL = f"""
SELECT * FROM ({MODEL_COUNTS_SQL})
ORDER BY total_count DESC, Model_Year ASC NULLS FIRST, Make ASC NULLS FIRST, Model ASC NULLS FIRST
LIMIT 10
"""

# Null, empty and filled counts per attribute column of the vehicles.
ATTRIBUTE_FILL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {col} = '') AS n_empty, count(*) FILTER (WHERE {col} <> '') AS n_filled "
    f"FROM ({TEXT_VEHICLES_SQL})"
    for _, col in ATTRIBUTES
)

# Every response record with its position and shape facts.
DECODE_RECORDS_SQL = f"""
WITH {RECORDS_SQL}
SELECT r.feed_file, r.line_no, r.element, r.received_at,
  CASE WHEN json_type(sc) = 'VARCHAR' THEN json_extract_string(sc, '$') END AS search_criteria,
  CASE WHEN sc IS NULL THEN 'absent' WHEN json_type(sc) = 'NULL' THEN 'null' WHEN json_type(sc) = 'VARCHAR' THEN 'string'
       WHEN json_type(sc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE 'other' END AS criteria_kind,
  CASE WHEN res IS NULL THEN 'absent' WHEN json_type(res) = 'NULL' THEN 'null' WHEN json_type(res) = 'ARRAY' THEN 'array'
       ELSE 'other' END AS results_kind,
  CASE WHEN json_type(res) = 'ARRAY' THEN
    (SELECT count(*) FROM items i WHERE i.feed_file = r.feed_file AND i.line_no = r.line_no AND i.element = r.element
       AND i.item_type = 'OBJECT') END AS n_items
FROM records r
"""

# Label to lookup ID: digit-only labels are their own ID; otherwise the ID
# whose lookup label matches after upper-casing and keeping only A-Z, 0-9.
def _resolve(col: str, label_col: str, id_col: str) -> str:
    norm = f"NULLIF(regexp_replace(upper({{x}}), '[^A-Z0-9]', '', 'g'), '')"
    return (
        f"CASE WHEN regexp_full_match(v.{col}, '[0-9]+') THEN TRY_CAST(v.{col} AS BIGINT) ELSE "
        f"(SELECT min(l.{id_col}) FROM body_lookup l WHERE {norm.format(x='l.' + label_col)} = "
        f"{norm.format(x='v.' + col)}) END"
    )


# Distinct VINs per level-1 segment, after resolving labels, the inner join
# on both IDs and the exclusions. Needs a view body_lookup of typed rows.
SEGMENT_COUNTS_SQL = f"""
WITH v AS ({TEXT_VEHICLES_SQL}),
r AS (
  SELECT v.Sent_VIN, {_resolve("Vehicle_Type_ID", "Vehicle_Type", "Vehicle_Type_ID")} AS t,
         {_resolve("Body_Class_ID", "Body_Class", "Body_Class_ID")} AS b
  FROM v
)
SELECT l.LX_BodyClass_lvl1 AS bodysegment, count(DISTINCT r.Sent_VIN) AS total_count
FROM r JOIN body_lookup l ON r.t = l.Vehicle_Type_ID AND r.b = l.Body_Class_ID
WHERE l.LX_BodyClass_lvl1 NOT IN ('MOTORCYCLE', 'BUS')
  AND NOT (l.LX_BodyClass_lvl1 = 'PASSENGER CAR' AND l.LX_BodyClass_lvl2 = 'CONVERTIBLE')
GROUP BY 1
"""

# Records kept by the text profile's rules, before deduplication by VIN.
TEXT_RECORDS_SQL = TEXT_VEHICLES_SQL.replace(
    f"SELECT {', '.join(_VEHICLE_COLUMNS)} FROM ranked WHERE pick = 1",
    "SELECT * FROM pivoted",
)

# Per VIN: first and last landing, records and files.
VIN_FIRST_SEEN_SQL = f"""
SELECT Sent_VIN, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS n_records, count(DISTINCT feed_file) AS n_files
FROM ({TEXT_RECORDS_SQL}) GROUP BY Sent_VIN
"""

_TUPLE = "(" + ", ".join(c for _, c in ATTRIBUTES) + ")"

# VINs with two or more records and their number of distinct attribute tuples.
VIN_CONFLICTS_SQL = f"""
SELECT Sent_VIN, count(*) AS n_records, count(DISTINCT {_TUPLE}) AS n_versions,
       count(DISTINCT {_TUPLE}) > 1 AS first_differs
FROM ({TEXT_RECORDS_SQL}) GROUP BY Sent_VIN HAVING count(*) >= 2
"""

# VINs holding at least one percent of all kept records, with exact counts.
FREQUENT_VINS_SQL = f"""
WITH c AS (SELECT Sent_VIN, count(*) AS est_count FROM ({TEXT_RECORDS_SQL}) GROUP BY Sent_VIN),
t AS (SELECT sum(est_count) AS n_total FROM c)
SELECT Sent_VIN, est_count, n_total FROM c, t WHERE est_count >= 0.01 * n_total
"""

# Runs of equal attribute tuples per VIN in arrival order.
VEHICLE_VERSION_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, lag({_TUPLE}) OVER (PARTITION BY Sent_VIN ORDER BY received_at, feed_file, line_no, element) AS prev_t
  FROM ({TEXT_RECORDS_SQL})
),
s AS (
  SELECT *, sum(CASE WHEN prev_t IS NOT DISTINCT FROM {_TUPLE} THEN 0 ELSE 1 END)
              OVER (PARTITION BY Sent_VIN ORDER BY received_at, feed_file, line_no, element) AS version_no
  FROM r
),
v AS (
  SELECT Sent_VIN, version_no, min(received_at) AS valid_from, count(*) AS n_records,
         {", ".join(f"any_value({c}) AS {c}" for _, c in ATTRIBUTES)}
  FROM s GROUP BY Sent_VIN, version_no
)
SELECT Sent_VIN, version_no::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY Sent_VIN ORDER BY version_no) AS valid_to,
       n_records, {", ".join(c for _, c in ATTRIBUTES)}
FROM v
"""

# Lines, files and late lines per UTC landing hour.
FEED_ARRIVAL_HOURLY_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_lines, count(DISTINCT feed_file) AS n_files,
       count(*) FILTER (WHERE CAST(received_at AS DATE) >
         TRY_CAST(regexp_extract(feed_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 2) || '-' ||
                  regexp_extract(feed_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 3) || '-' ||
                  regexp_extract(feed_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 4) AS DATE)) AS n_late_lines
FROM decode_lines GROUP BY ALL
"""

# The lookup parsed from its CSV lines: fields split on commas outside double
# quotes, quotes removed and doubled quotes unescaped, empty fields null.
_FIELD = "NULLIF(regexp_replace(regexp_replace(f[{i}], '^\"(.*)\"$', '\\1'), '\"\"', '\"', 'g'), '')"
BODY_LOOKUP_SQL = f"""
SELECT TRY_CAST({_FIELD.format(i=1)} AS BIGINT) AS Vehicle_Type_ID, {_FIELD.format(i=2)} AS Vehicle_Type,
       TRY_CAST({_FIELD.format(i=3)} AS BIGINT) AS Body_Class_ID, {_FIELD.format(i=4)} AS Body_Class,
       {_FIELD.format(i=5)} AS LX_BodyClass_lvl1, {_FIELD.format(i=6)} AS LX_BodyClass_lvl2,
       TRY_CAST({_FIELD.format(i=7)} AS BOOLEAN) AS Incomplete_Chassis
FROM (SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
      FROM body_class_csv WHERE line_no > 1)
"""

_NORM = "NULLIF(regexp_replace(upper({x}), '[^A-Z0-9]', '', 'g'), '')"


def _resolved(col: str, label_col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(v.{col}, '[0-9]+') THEN TRY_CAST(v.{col} AS BIGINT) ELSE "
        f"(SELECT min(l.{col}) FROM lk l WHERE {_NORM.format(x='l.' + label_col)} = {_NORM.format(x='v.' + col)}) END"
    )


# Text-profile vehicles with both label columns resolved to lookup IDs.
RESOLVED_SQL = f"""
lk AS ({BODY_LOOKUP_SQL}),
v AS ({TEXT_VEHICLES_SQL}),
rv AS (
  SELECT v.* REPLACE ({_resolved("Vehicle_Type_ID", "Vehicle_Type")} AS Vehicle_Type_ID,
                      {_resolved("Body_Class_ID", "Body_Class")} AS Body_Class_ID)
  FROM v
)
"""


def _segment_rows(null_safe: bool) -> str:
    body = "rv.Body_Class_ID IS NOT DISTINCT FROM lk.Body_Class_ID" if null_safe else "rv.Body_Class_ID = lk.Body_Class_ID"
    return f"""
kept AS (
  SELECT rv.*, lk.LX_BodyClass_lvl1, lk.LX_BodyClass_lvl2 FROM rv JOIN lk
    ON rv.Vehicle_Type_ID = lk.Vehicle_Type_ID AND {body}
  WHERE lk.LX_BodyClass_lvl1 NOT IN ('MOTORCYCLE', 'BUS')
    AND NOT (lk.LX_BodyClass_lvl1 = 'PASSENGER CAR' AND lk.LX_BodyClass_lvl2 = 'CONVERTIBLE')
)
"""


# Segment report from the table's own lookup lines.
SEGMENT_COUNTS_FROM_LINES_SQL = f"""
WITH {RESOLVED_SQL}, {_segment_rows(False)}
SELECT LX_BodyClass_lvl1 AS bodysegment, count(DISTINCT Sent_VIN) AS total_count FROM kept GROUP BY 1
"""

# Segment report where a vehicle without a body class matches its type's default row.
SEGMENT_COUNTS_NULL_SAFE_SQL = f"""
WITH {RESOLVED_SQL}, {_segment_rows(True)}
SELECT LX_BodyClass_lvl1 AS bodysegment, count(DISTINCT Sent_VIN) AS total_count FROM kept GROUP BY 1
"""

# Distinct VINs per segment and model year.
SEGMENT_YEAR_COUNTS_SQL = f"""
WITH {RESOLVED_SQL}, {_segment_rows(False)}
SELECT LX_BodyClass_lvl1 AS bodysegment, Model_Year, count(DISTINCT Sent_VIN) AS total_count FROM kept GROUP BY 1, 2
"""

# Price statistics per segment over usable prices.
PRICE_BY_SEGMENT_SQL = f"""
WITH {RESOLVED_SQL}, {_segment_rows(False)},
p AS (
  SELECT LX_BodyClass_lvl1 AS bodysegment,
    CASE WHEN regexp_full_match(trim(Base_Price, {WS}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(Base_Price, {WS}) AS DOUBLE) END AS price
  FROM kept
),
q AS (SELECT bodysegment, CASE WHEN isfinite(price) THEN price END AS price FROM p)
SELECT bodysegment, count(price) AS n_priced, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM q GROUP BY 1
"""

# Vehicles matched to every lookup row by plain equality of both IDs.
LOOKUP_MATCH_COUNTS_SQL = f"""
WITH {RESOLVED_SQL}
SELECT lk.Vehicle_Type_ID, lk.Body_Class_ID, lk.LX_BodyClass_lvl1, lk.LX_BodyClass_lvl2,
       count(DISTINCT rv.Sent_VIN) AS n_vehicles
FROM lk LEFT JOIN rv ON rv.Vehicle_Type_ID = lk.Vehicle_Type_ID AND rv.Body_Class_ID = lk.Body_Class_ID
GROUP BY ALL
"""

# Every distinct label of the two ID columns with its resolved ID and use count.
BODY_LABEL_RESOLUTION_SQL = f"""
WITH lk AS ({BODY_LOOKUP_SQL}), v AS ({TEXT_VEHICLES_SQL}),
labels AS (
  SELECT 'Vehicle_Type_ID' AS source_column, Vehicle_Type_ID AS label, count(*) AS n_vehicles FROM v
  WHERE Vehicle_Type_ID IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'Body_Class_ID', Body_Class_ID, count(*) FROM v WHERE Body_Class_ID IS NOT NULL GROUP BY 2
)
SELECT source_column, label,
  CASE WHEN regexp_full_match(label, '[0-9]+') THEN TRY_CAST(label AS BIGINT)
       WHEN source_column = 'Vehicle_Type_ID' THEN
         (SELECT min(l.Vehicle_Type_ID) FROM lk l WHERE {_NORM.format(x='l.Vehicle_Type')} = {_NORM.format(x='label')})
       ELSE (SELECT min(l.Body_Class_ID) FROM lk l WHERE {_NORM.format(x='l.Body_Class')} = {_NORM.format(x='label')})
  END AS resolved_id,
  n_vehicles
FROM labels
"""

# Both key rules side by side for every record whose criteria is a string.
VIN_KEY_COMPARE_SQL = f"""
WITH {RECORDS_SQL},
string_keyed AS (SELECT feed_file, line_no, element, json_extract_string(sc, '$') AS search_criteria
      FROM records WHERE json_type(sc) = 'VARCHAR'),
k AS (
  SELECT *, NULLIF(trim(replace(search_criteria, 'VIN:', ''), {WS}), '') AS text_key,
         CASE WHEN contains(search_criteria, 'VIN:')
              THEN NULLIF(trim(split_part(search_criteria, 'VIN:', 2), {WS}), '') END AS typed_key
  FROM string_keyed
)
SELECT *, CASE WHEN text_key IS NULL AND typed_key IS NULL THEN NULL
               ELSE coalesce(text_key = typed_key, FALSE) END AS same
FROM k
"""

# Which keys each profile publishes.
PROFILE_KEY_DIFF_SQL = f"""
WITH t AS (SELECT Sent_VIN FROM ({TEXT_VEHICLES_SQL})), y AS (SELECT Sent_VIN FROM ({TYPED_VEHICLES_SQL}))
SELECT coalesce(t.Sent_VIN, y.Sent_VIN) AS Sent_VIN, t.Sent_VIN IS NOT NULL AS in_text, y.Sent_VIN IS NOT NULL AS in_typed
FROM t FULL OUTER JOIN y ON t.Sent_VIN = y.Sent_VIN
"""

# Makes spelled several ways that agree after stripping and upper-casing.
MAKE_SPELLING_VARIANTS_SQL = f"""
WITH k AS (
  SELECT Sent_VIN, Make, upper(trim(Make, {WS})) AS make_key FROM ({TEXT_VEHICLES_SQL})
  WHERE Make IS NOT NULL AND Make <> ''
),
sp AS (SELECT make_key, Make, count(DISTINCT Sent_VIN) AS n FROM k GROUP BY ALL),
agg AS (
  SELECT make_key, count(*) AS n_spellings, arg_min(Make, (-n, Make)) AS top_spelling
  FROM sp GROUP BY make_key HAVING count(*) >= 2
)
SELECT a.make_key, a.n_spellings, count(DISTINCT k.Sent_VIN) AS n_vins, any_value(a.top_spelling) AS top_spelling
FROM agg a JOIN k USING (make_key) GROUP BY a.make_key, a.n_spellings
"""

# Every distinct variable of every kept record, valued by its last item.
VEHICLE_ATTRIBUTES_LONG_SQL = TEXT_VEHICLES_SQL.replace(
    f"SELECT {', '.join(_VEHICLE_COLUMNS)} FROM ranked WHERE pick = 1",
    "SELECT k.feed_file, k.line_no, k.element, k.Sent_VIN, n.variable, n.val AS value "
    "FROM kept k JOIN last_named n USING (feed_file, line_no, element)",
)

_BATCH_DATE = (
    "TRY_CAST(regexp_extract(feed_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 2) || '-' || "
    "regexp_extract(feed_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 3) || '-' || "
    "regexp_extract(feed_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 4) AS DATE)"
)

# Per delivered file: lines, deliveries, lateness, invalid lines, records, keyed records.
FEED_FILE_SUMMARY_SQL = f"""
WITH {RECORDS_SQL},
pf AS (
  SELECT feed_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, min(received_at) AS first_received_at
  FROM decode_lines GROUP BY 1
),
ok AS (SELECT DISTINCT feed_file, line_no FROM s WHERE s <> '' AND json_valid(s)),
inv AS (
  SELECT l.feed_file, count(*) AS n_invalid FROM (SELECT DISTINCT feed_file, line_no FROM decode_lines) l
  ANTI JOIN ok USING (feed_file, line_no) GROUP BY 1
),
rc AS (
  SELECT feed_file, count(*) AS n_records,
         count(*) FILTER (WHERE json_type(sc) = 'VARCHAR' AND {_TEXT_KEY} IS NOT NULL) AS n_keyed
  FROM records GROUP BY 1
)
SELECT pf.feed_file, {_BATCH_DATE} AS batch_date, n_lines, (n_rows // n_lines)::BIGINT AS deliveries, first_received_at,
       date_diff('day', {_BATCH_DATE}, CAST(first_received_at AS DATE))::INTEGER AS late_days,
       coalesce(n_invalid, 0) AS n_invalid, coalesce(n_records, 0) AS n_records, coalesce(n_keyed, 0) AS n_keyed
FROM pf LEFT JOIN inv USING (feed_file) LEFT JOIN rc USING (feed_file)
"""

# Lines and records the text profile drops as malformed, with the reason.
DECODE_QUARANTINE_SQL = f"""
WITH {RECORDS_SQL},
dl AS (SELECT DISTINCT feed_file, line_no, line FROM decode_lines),
valid AS (SELECT feed_file, line_no, s FROM s WHERE s <> '' AND json_valid(s)),
kinds AS (SELECT feed_file, line_no, json_type(s::JSON) AS t FROM valid),
with_recs AS (SELECT DISTINCT feed_file, line_no FROM records),
line_rows AS (
  SELECT dl.feed_file, dl.line_no, NULL::INTEGER AS element,
    CASE WHEN k.t IS NULL THEN 'invalid_json'
         WHEN w.line_no IS NULL THEN 'no_records' END AS reason, dl.line
  FROM dl LEFT JOIN kinds k USING (feed_file, line_no) LEFT JOIN with_recs w USING (feed_file, line_no)
),
rec_rows AS (
  SELECT r.feed_file, r.line_no, r.element,
    CASE WHEN NOT coalesce(json_type(r.sc) = 'VARCHAR' AND {_TEXT_KEY.replace("sc", "r.sc")} IS NOT NULL, FALSE)
           THEN 'bad_key'
         WHEN EXISTS (SELECT 1 FROM items b WHERE b.feed_file = r.feed_file AND b.line_no = r.line_no
                        AND b.element = r.element AND b.item_type = 'OBJECT' AND b.var IS NULL)
           THEN 'item_without_variable' END AS reason, dl.line
  FROM records r JOIN dl USING (feed_file, line_no)
)
SELECT * FROM line_rows WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM rec_rows WHERE reason IS NOT NULL
"""

# Text-profile vehicles with the UTC date of the record that supplied them.
VEHICLE_BACKFILL_SQL = TEXT_VEHICLES_SQL.replace(
    f"SELECT {', '.join(_VEHICLE_COLUMNS)} FROM ranked WHERE pick = 1",
    f"SELECT {', '.join(_VEHICLE_COLUMNS)}, CAST(received_at AS DATE) AS loaded_on FROM ranked WHERE pick = 1",
)

# First filled value of every attribute per VIN, else the first record's null or empty text.
_FILLS = ",\n       ".join(
    f"coalesce(arg_min({c}, o) FILTER (WHERE {c} <> ''), arg_min_null({c}, o)) AS {c}" for _, c in ATTRIBUTES
)
_GAINS = " + ".join(
    f"(count(*) FILTER (WHERE {c} <> '') > 0 AND coalesce(arg_min_null({c}, o), '') = '')::INTEGER" for _, c in ATTRIBUTES
)
VEHICLE_GAP_FILL_SQL = f"""
SELECT Sent_VIN, {_FILLS}, {_GAINS} AS n_filled
FROM (SELECT *, (received_at, feed_file, line_no, element) AS o FROM ({TEXT_RECORDS_SQL})) GROUP BY Sent_VIN
"""

# Days from batch date to first decode per VIN, by month of batch date.
VIN_DECODE_LATENCY_SQL = f"""
WITH first AS (
  SELECT Sent_VIN, min((received_at, feed_file)) AS f FROM ({TEXT_RECORDS_SQL}) GROUP BY Sent_VIN
),
d AS (SELECT {_BATCH_DATE.replace("feed_file", "f[2]")} AS batch, CAST(f[1] AS DATE) AS landed FROM first)
SELECT year(batch)::INTEGER AS year, month(batch)::INTEGER AS month, count(*) AS n_vins,
       count(*) FILTER (WHERE landed > batch) AS n_late, avg(landed - batch) AS avg_days, max(landed - batch)::INTEGER AS max_days
FROM d GROUP BY ALL
"""
