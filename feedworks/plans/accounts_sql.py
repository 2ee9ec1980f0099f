"""Reference SQL (DuckDB dialect) for the accounts jobs.

Each constant states what one job returns, computed straight from the
``account_fetches`` table with DuckDB's JSON functions, sharing no code
with the Spark jobs.
"""

from __future__ import annotations

# Why a fetch did not land in bronze; 'landed' when it did.
_OUTCOME = """CASE WHEN status_code IS NULL THEN 'no_response'
     WHEN status_code <> 200 THEN 'http_error'
     WHEN body IS NULL OR NOT coalesce(json_valid(trim(body, ' ' || chr(9) || chr(10) || chr(13))), FALSE)
          OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'invalid_json'
     ELSE 'landed' END"""

# Every fetch that did not land, with the reason.
BRONZE_QUARANTINE_SQL = f"""
SELECT fetch_id, login_id, fetched_at, status_code, reason FROM (
  SELECT *, {_OUTCOME} AS reason FROM account_fetches) WHERE reason <> 'landed'
"""

# Fetch counts per UTC fetch date and outcome.
FETCH_STATUS_DAILY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS date, {_OUTCOME} AS outcome, count(*) AS n_fetches,
       count(DISTINCT login_id) AS n_logins
FROM account_fetches GROUP BY ALL
"""

# One row per object element of each landed payload's accounts array,
# with the required fields present, stamped with the fetch time.
SILVER_BY_SNAPSHOT_SQL = f"""
WITH landed AS (
  SELECT fetch_id, fetched_at, body::JSON AS doc FROM account_fetches WHERE {_OUTCOME} = 'landed'
),
elems AS (
  SELECT fetch_id, fetched_at, i::INTEGER AS position, json_extract(doc, '$.accounts[' || i || ']') AS a
  FROM landed,
       range(CASE WHEN json_type(doc, '$.accounts') = 'ARRAY' THEN json_array_length(doc, '$.accounts')::BIGINT ELSE 0 END) t(i)
),
typed AS (
  SELECT fetch_id, fetched_at, position,
    json_extract_string(a, '$.type') AS type,
    json_extract_string(a, '$.number') AS number,
    json_extract_string(a, '$.status') AS status,
    TRY_CAST(json_extract_string(a, '$.isPrimary') AS BOOLEAN) AS isPrimary,
    TRY_CAST(json_extract_string(a, '$.isBilling') AS BOOLEAN) AS isBilling,
    json_extract_string(a, '$.clientAccountType') AS clientAccountType,
    json_extract_string(a, '$.accountId') AS accountId,
    TRY_CAST(json_extract_string(a, '$.marketValueUSD') AS DOUBLE) AS marketValueUSD,
    json_extract_string(a, '$.currency') AS currency
  FROM elems WHERE json_type(a) = 'OBJECT'
)
SELECT fetch_id, position, type, number, status, isPrimary, isBilling, clientAccountType, accountId,
       marketValueUSD, currency, fetched_at AS processed_at, CAST(fetched_at AS DATE) AS date,
       year(fetched_at)::INTEGER AS year, month(fetched_at)::INTEGER AS month
FROM typed WHERE number IS NOT NULL AND type IS NOT NULL AND status IS NOT NULL
"""

# Market value per account and fetch month, each value rounded half-up to cents.
SNAPSHOT_MONTH_TOTALS_SQL = f"""
SELECT accountId, year, month,
       CAST(sum(CAST(round(marketValueUSD::DECIMAL(38, 9), 2) AS DECIMAL(18, 2))) AS DECIMAL(28, 2))
         AS total_market_value
FROM ({SILVER_BY_SNAPSHOT_SQL}) GROUP BY ALL
"""

# Newest snapshot per account: latest fetch time, then greatest fetch id,
# then smallest position.
ACCOUNT_LATEST_SQL = f"""
SELECT accountId, number, type, status, marketValueUSD, processed_at AS fetched_at, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId
                               ORDER BY processed_at DESC, fetch_id DESC, position ASC) AS rn
  FROM ({SILVER_BY_SNAPSHOT_SQL}) WHERE accountId IS NOT NULL) WHERE rn = 1
"""

# Per field name of the account objects: objects carrying it, those with a
# JSON null, fetches holding them, first and last fetch time.
ACCOUNT_FIELD_DRIFT_SQL = f"""
WITH landed AS (
  SELECT fetch_id, fetched_at, body::JSON AS doc FROM account_fetches WHERE {_OUTCOME} = 'landed'
),
objs AS (
  SELECT fetch_id, fetched_at, json_extract(doc, '$.accounts[' || i || ']') AS a
  FROM landed,
       range(CASE WHEN json_type(doc, '$.accounts') = 'ARRAY' THEN json_array_length(doc, '$.accounts')::BIGINT ELSE 0 END) t(i)
),
fields AS (
  SELECT fetch_id, fetched_at, k AS field, json_type(a, '$."' || k || '"') AS t
  FROM (SELECT *, unnest(json_keys(a)) AS k FROM objs WHERE json_type(a) = 'OBJECT')
)
SELECT field, count(*) AS n_objects, count(*) FILTER (WHERE t = 'NULL') AS n_null,
       count(DISTINCT fetch_id) AS n_fetches, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fields GROUP BY field
"""

# Landed payloads under their UTC snapshot names.
LAND_BRONZE_SQL = f"""
SELECT fetch_id, 'accounts_raw_' || strftime(fetched_at, '%Y%m%dT%H%M%S%f') AS snapshot, fetched_at, body AS payload
FROM account_fetches WHERE {_OUTCOME} = 'landed'
"""

# Account elements dropped by silver, with the missing required fields.
_ELEMENTS_SQL = SILVER_BY_SNAPSHOT_SQL.split("SELECT fetch_id, position, type, number, status, isPrimary")[0]
SILVER_REJECTS_SQL = f"""
{_ELEMENTS_SQL}
SELECT fetch_id, position, accountId,
       concat_ws(',', CASE WHEN number IS NULL THEN 'number' END, CASE WHEN type IS NULL THEN 'type' END,
                 CASE WHEN status IS NULL THEN 'status' END) AS missing
FROM typed WHERE number IS NULL OR type IS NULL OR status IS NULL
"""

# Each account's monthly total beside its month's total and its share.
GOLD_MONTH_SHARE_SQL = f"""
WITH t AS ({SNAPSHOT_MONTH_TOTALS_SQL})
SELECT accountId, year, month, total_market_value,
       CAST(sum(total_market_value) OVER (PARTITION BY year, month) AS DECIMAL(38, 2)) AS month_total,
       CASE WHEN sum(total_market_value) OVER (PARTITION BY year, month) <> 0
            THEN total_market_value::DOUBLE / (sum(total_market_value) OVER (PARTITION BY year, month))::DOUBLE END AS share
FROM t
"""

_KEYED = f"(SELECT * FROM ({SILVER_BY_SNAPSHOT_SQL}) WHERE accountId IS NOT NULL)"

# Value at the last snapshot of each account and month.
ACCOUNT_MONTH_END_VALUE_SQL = f"""
SELECT accountId, year, month, processed_at AS as_of, marketValueUSD AS market_value FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId, year, month
                               ORDER BY processed_at DESC, fetch_id DESC, position ASC) AS rn FROM {_KEYED})
WHERE rn = 1
"""

# Day-end value per account and change since the previous day with a snapshot.
ACCOUNT_DAILY_VALUE_CHANGE_SQL = f"""
WITH d AS (
  SELECT accountId, date AS day, count(*) AS n_snapshots,
         arg_max_null(marketValueUSD, (processed_at, fetch_id, position)) AS day_value
  FROM {_KEYED} GROUP BY accountId, date
)
SELECT accountId, day, day_value, lag(day) OVER w AS prev_day, day_value - lag(day_value) OVER w AS change, n_snapshots
FROM d WINDOW w AS (PARTITION BY accountId ORDER BY day)
"""

# Per login: fetches, landed fetches, last landing, distinct accounts seen.
LOGIN_FETCH_SUMMARY_SQL = f"""
WITH f AS (SELECT *, {_OUTCOME} AS outcome FROM account_fetches),
a AS (
  SELECT f.login_id, count(DISTINCT s.accountId) AS n_accounts
  FROM {_KEYED} s JOIN f USING (fetch_id) GROUP BY f.login_id
)
SELECT f.login_id, count(*) AS n_fetches, count(*) FILTER (WHERE outcome = 'landed') AS n_landed,
       max(fetched_at) FILTER (WHERE outcome = 'landed') AS last_landed_at, coalesce(any_value(a.n_accounts), 0) AS n_accounts
FROM f LEFT JOIN a USING (login_id) GROUP BY f.login_id
"""

# Fetch outcomes per UTC hour of fetch time.
FETCH_OUTCOMES_HOURLY_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS window_start, {_OUTCOME} AS outcome, count(*) AS n_fetches
FROM account_fetches GROUP BY ALL
"""

# Runs of equal status and type per account, in fetch order.
ACCOUNT_STATUS_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, lag((status, type)) OVER (PARTITION BY accountId ORDER BY processed_at, fetch_id, position) AS prev
  FROM {_KEYED}
),
g AS (
  SELECT *, sum(CASE WHEN prev IS NOT DISTINCT FROM (status, type) THEN 0 ELSE 1 END)
              OVER (PARTITION BY accountId ORDER BY processed_at, fetch_id, position) AS vno
  FROM r
),
v AS (
  SELECT accountId, vno, any_value(status) AS status, any_value(type) AS type, min(processed_at) AS valid_from,
         count(*) AS n_snapshots
  FROM g GROUP BY accountId, vno
)
SELECT accountId, status, type, valid_from, lead(valid_from) OVER (PARTITION BY accountId ORDER BY vno) AS valid_to,
       n_snapshots
FROM v
"""

# Values of keyed silver rows with the login of their fetch and their month, counted from year 0.
_VALUED = f"""SELECT s.*, f.login_id, s.year * 12 + s.month - 1 AS m, CAST(round(marketValueUSD::DECIMAL(38, 9), 2) AS DECIMAL(28, 2)) AS v
FROM ({SILVER_BY_SNAPSHOT_SQL}) s JOIN account_fetches f USING (fetch_id) WHERE accountId IS NOT NULL AND marketValueUSD IS NOT NULL"""

# Accounts, accounts without a snapshot in the month, and total value per login at each month's end.
LOGIN_MONTH_END_PORTFOLIO_SQL = f"""
WITH r AS ({_VALUED}),
months AS (SELECT unnest(range(min(m), max(m) + 1)) AS month_no FROM r),
held AS (
  SELECT month_no, r.* FROM months JOIN r ON m <= month_no
  QUALIFY row_number() OVER (PARTITION BY month_no, accountId ORDER BY processed_at DESC, fetch_id DESC, position) = 1
)
SELECT (month_no // 12)::INTEGER AS year, (month_no % 12 + 1)::INTEGER AS month, login_id, count(*) AS n_accounts,
       count(*) FILTER (WHERE m < month_no) AS n_carried, CAST(sum(v) AS DECIMAL(28, 2)) AS total_value
FROM held GROUP BY month_no, login_id
"""

# Accounts that only one of two successive months of a login's snapshots shows.
LOGIN_ACCOUNT_CHURN_SQL = f"""
WITH landed AS (
  SELECT login_id, year(fetched_at) * 12 + month(fetched_at) - 1 AS m, body::JSON AS doc FROM account_fetches WHERE {_OUTCOME} = 'landed'
),
arrays AS (SELECT * FROM landed WHERE json_type(doc, '$.accounts') = 'ARRAY'),
pairs AS (SELECT login_id, m, lag(m) OVER (PARTITION BY login_id ORDER BY m) AS before FROM (SELECT DISTINCT login_id, m FROM arrays)),
ids AS (
  SELECT DISTINCT login_id, m, json_extract_string(doc, '$.accounts[' || i || '].accountId') AS accountId
  FROM arrays, range(json_array_length(doc, '$.accounts')::BIGINT) t(i)
),
changes AS (
  SELECT p.login_id, p.m, i.accountId, 'appeared' AS change FROM pairs p JOIN ids i ON i.login_id = p.login_id AND i.m = p.m
  WHERE before IS NOT NULL AND NOT EXISTS (FROM ids o WHERE o.login_id = p.login_id AND o.m = p.before AND o.accountId = i.accountId)
  UNION ALL
  SELECT p.login_id, p.m, i.accountId, 'disappeared' FROM pairs p JOIN ids i ON i.login_id = p.login_id AND i.m = p.before
  WHERE NOT EXISTS (FROM ids o WHERE o.login_id = p.login_id AND o.m = p.m AND o.accountId = i.accountId)
)
SELECT login_id, (m // 12)::INTEGER AS year, (m % 12 + 1)::INTEGER AS month, accountId, change FROM changes WHERE accountId IS NOT NULL
"""

# Per month of fetch: fetches, landed or not; account objects, kept or not; value in silver and gold.
ACCOUNTS_LAYER_AUDIT_SQL = f"""
WITH f AS (SELECT year(fetched_at)::INTEGER AS year, month(fetched_at)::INTEGER AS month, count(*) AS n_fetches,
                  count(*) FILTER (WHERE {_OUTCOME} = 'landed') AS n_landed FROM account_fetches GROUP BY ALL),
s AS (SELECT year, month, count(*) AS n_silver, CAST(sum(CAST(round(marketValueUSD::DECIMAL(38, 9), 2) AS DECIMAL(28, 2))) AS DECIMAL(38, 2)) AS value
      FROM ({SILVER_BY_SNAPSHOT_SQL}) GROUP BY ALL),
r AS (SELECT year(fetched_at)::INTEGER AS year, month(fetched_at)::INTEGER AS month, count(*) AS n_rejected
      FROM ({SILVER_REJECTS_SQL}) JOIN account_fetches USING (fetch_id) GROUP BY ALL)
SELECT year, month, n_fetches, n_landed, n_fetches - n_landed AS n_quarantined,
       coalesce(n_silver, 0) + coalesce(n_rejected, 0) AS n_elements, coalesce(n_silver, 0) AS n_silver,
       coalesce(n_rejected, 0) AS n_rejected, value AS silver_value, value AS gold_value, TRUE AS balanced
FROM f LEFT JOIN s USING (year, month) LEFT JOIN r USING (year, month)
"""

# Unbroken runs of failed fetches per login, with the good fetches around them.
LOGIN_STALE_PERIODS_SQL = f"""
WITH f AS (SELECT login_id, fetch_id, fetched_at, {_OUTCOME} <> 'landed' AS failed FROM account_fetches),
r AS (
  SELECT *, lag(fetched_at) OVER w AS before, lead(fetched_at) OVER w AS after,
         row_number() OVER w - row_number() OVER (PARTITION BY login_id, failed ORDER BY fetched_at, fetch_id) AS run
  FROM f WINDOW w AS (PARTITION BY login_id ORDER BY fetched_at, fetch_id)
),
p AS (
  SELECT login_id, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id, min(fetched_at) AS failed_at, count(*) AS n_failed,
         arg_min_null(before, (fetched_at, fetch_id)) AS last_good_at, arg_max_null(after, (fetched_at, fetch_id)) AS recovered_at
  FROM r WHERE failed GROUP BY login_id, run
)
SELECT *, (epoch_us(recovered_at) - epoch_us(last_good_at)) / 3600000000 AS stale_hours FROM p
"""

# Largest fall of each account's positive values from their running peak.
ACCOUNT_MAX_DRAWDOWN_SQL = f"""
WITH v AS (
  SELECT accountId, processed_at AS seen_at, marketValueUSD AS v, row_number() OVER (PARTITION BY accountId ORDER BY processed_at, fetch_id, position) AS n
  FROM {_KEYED} WHERE marketValueUSD > 0 AND marketValueUSD < 'Infinity'::DOUBLE
),
p AS (SELECT *, max(v) OVER (PARTITION BY accountId ORDER BY n) AS peak FROM v),
w AS (SELECT *, (peak - v) / peak AS fall, row_number() OVER (PARTITION BY accountId ORDER BY (peak - v) / peak DESC, n) AS rank FROM p)
SELECT accountId, fall AS max_fall,
       CASE WHEN fall > 0 THEN (SELECT min(v.seen_at) FROM v WHERE v.accountId = w.accountId AND v.v = w.peak) END AS peak_at,
       CASE WHEN fall > 0 THEN peak END AS peak_value, CASE WHEN fall > 0 THEN seen_at END AS low_at, CASE WHEN fall > 0 THEN v END AS low_value
FROM w WHERE rank = 1
"""
