"""DuckDB SQL that states independently what several queries return.

Each constant is a complete statement over views named after the tables
(``rate_fetches``, ``dim_currency``, ...).  The tests run them in DuckDB over the
same Parquet files and compare with the Spark queries.  Shared steps are common
table expressions reused by several statements.
"""

# Distinct landed snapshots with their parsed envelope and outcome, judged in
# requested order against the given warehouse dimensions.
_STATUS_CTES_TEMPLATE = r"""
landed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS copy_no
                 FROM rate_fetches) WHERE copy_no = 1 AND ({landed_filter})
),
valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS vbody FROM landed
),
parsed AS (
  SELECT snapshot_id, requested_date, requested_base, fetched_at, vbody AS body,
    coalesce(body IS NOT NULL AND http_status BETWEEN 200 AND 299, false) AS fetch_ok,
    coalesce(json_type(vbody) = 'OBJECT', false) AS is_object,
    json_type(vbody, '$.rates') AS rates_type,
    json_type(vbody, '$.date') IS NOT NULL AS has_date,
    json_extract_string(vbody, '$.date') AS date_text,
    json_extract_string(vbody, '$.base') AS base,
    json_extract_string(vbody, '$.timestamp') AS ts_text
  FROM valid
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS body_date
  FROM parsed
),
entries AS (
  SELECT d.snapshot_id, e.id AS entry_id, e.key AS currency_code, e.type AS vtype,
         CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END AS vtext
  FROM dated d, json_each(json_extract(d.body, '$.rates')) e
  WHERE d.is_object AND d.rates_type = 'OBJECT'
),
kinds AS (
  SELECT *, CASE
      WHEN vtype IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
      WHEN vtype = 'NULL' THEN 'null'
      WHEN vtype = 'VARCHAR' AND regexp_full_match(vtext, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'text'
      ELSE 'bad' END AS kind
  FROM entries
),
bad_rate_ids AS (
  SELECT DISTINCT snapshot_id FROM kinds
  WHERE kind = 'bad' AND currency_code IN (SELECT short_code FROM {dim_currency} WHERE short_code IS NOT NULL)
),
entry_counts AS (SELECT snapshot_id, count(*) AS n FROM entries GROUP BY snapshot_id),
pre AS (
  SELECT d.*, CASE
      WHEN NOT fetch_ok THEN 'fetch_error'
      WHEN NOT is_object THEN 'bad_json'
      WHEN rates_type IS NOT NULL AND rates_type <> 'OBJECT' THEN 'bad_shape'
      WHEN rates_type IS NULL OR coalesce(c.n, 0) = 0 THEN 'empty'
      WHEN has_date AND body_date IS NULL THEN 'bad_date'
      WHEN b.snapshot_id IS NOT NULL THEN 'bad_rate' END AS pre_status,
    CASE WHEN has_date THEN body_date ELSE requested_date END AS eff_date
  FROM dated d LEFT JOIN entry_counts c USING (snapshot_id) LEFT JOIN bad_rate_ids b USING (snapshot_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY requested_base, eff_date
                               ORDER BY {order_by}) AS rn
  FROM pre WHERE pre_status IS NULL
),
status AS (
  SELECT snapshot_id, requested_date, requested_base, fetched_at, base, ts_text, has_date, body_date,
         CASE WHEN pre_status = 'bad_rate' THEN eff_date END AS effective_date, pre_status AS status
  FROM pre WHERE pre_status IS NOT NULL
  UNION ALL
  SELECT snapshot_id, requested_date, requested_base, fetched_at, base, ts_text, has_date, body_date, eff_date,
         CASE WHEN rn > 1 OR eff_date IN (SELECT date FROM {dim_date}) THEN 'duplicate' ELSE 'loaded' END
  FROM ranked
),
quotes AS (
  SELECT s.snapshot_id, s.requested_base, s.status,
         CAST(min(k.entry_pos) AS INTEGER) AS pos, k.currency_code,
         arg_max_null(CASE WHEN k.kind IN ('number', 'text') THEN TRY_CAST(k.vtext AS DOUBLE) END, k.entry_pos) AS rate,
         any_value(s.base) AS base_currency, any_value(s.effective_date) AS date,
         any_value(CASE WHEN TRY_CAST(s.ts_text AS DOUBLE) IS NULL OR TRY_CAST(s.ts_text AS DOUBLE) = 0
                        THEN {run_ts}
                        ELSE CAST(round_even(TRY_CAST(s.ts_text AS DOUBLE), 0) AS BIGINT) END) AS timestamp
  FROM status s JOIN (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY entry_id) - 1 AS entry_pos
                      FROM kinds) k USING (snapshot_id)
  WHERE s.status IN ('bad_rate', 'duplicate', 'loaded')
  GROUP BY s.snapshot_id, s.requested_base, s.status, k.currency_code
)
"""


def status_ctes(dim_date: str = "dim_date", dim_currency: str = "dim_currency",
                order_by: str = "requested_date, fetched_at, snapshot_id",
                run_ts: str = "0", landed_filter: str = "true") -> str:
    """The shared CTEs, judged against the named date and currency relations."""
    return (_STATUS_CTES_TEMPLATE.replace("{dim_date}", dim_date)
            .replace("{dim_currency}", dim_currency)
            .replace("{order_by}", order_by).replace("{run_ts}", run_ts)
            .replace("{landed_filter}", landed_filter))


EMPTY_DATES = "(SELECT CAST(NULL AS DATE) AS date WHERE false)"

SNAPSHOT_STATUS_SQL = "WITH " + status_ctes() + """
SELECT snapshot_id, requested_date, requested_base, effective_date, status FROM status
"""

# IEEE division as DuckDB states it: NULL in, NULL out; x/0 is +-inf, 0/0 NaN.
def _ratio(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
            f"WHEN {b} = 0 THEN CASE WHEN {a} > 0 THEN 'inf'::DOUBLE WHEN {a} < 0 THEN '-inf'::DOUBLE "
            f"ELSE 'nan'::DOUBLE END ELSE {a} / {b} END")


_VALUED = """
valued AS (
  SELECT f.fact_id, f.currency_id, f.rate, d.date, c.short_code AS currency_code
  FROM fact_exchange_rate f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_currency c ON f.currency_id = c.currency_id
  WHERE f.rate IS NOT NULL
)
"""

LATEST_RATE_PER_CURRENCY_SQL = "WITH " + _VALUED + """
SELECT currency_id, any_value(currency_code) AS currency_code, max(date) AS date,
       arg_max(rate, (date, fact_id)) AS rate
FROM valued GROUP BY currency_id
"""

REBASED_RATES_SQL = f"""
SELECT d.date, c.short_code AS currency_code, {_ratio('f.rate', 'b.rate')} AS rate
FROM fact_exchange_rate f
JOIN dim_currency c ON f.currency_id = c.currency_id
JOIN (SELECT fb.date_id, fb.rate FROM fact_exchange_rate fb
      JOIN dim_currency cb ON fb.currency_id = cb.currency_id WHERE cb.short_code = 'EUR') b
  ON f.date_id = b.date_id
JOIN dim_date d ON f.date_id = d.date_id
"""

CROSS_RATE_MATRIX_SQL = """
WITH day AS (
  SELECT max(d.date) AS day FROM dim_date d
  WHERE d.date_id IN (SELECT date_id FROM fact_exchange_rate WHERE rate IS NOT NULL)
),
q AS (
  SELECT c.short_code AS code, arg_max(f.rate, f.fact_id) AS rate
  FROM fact_exchange_rate f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_currency c ON f.currency_id = c.currency_id
  WHERE d.date = (SELECT day FROM day) AND f.rate IS NOT NULL AND f.rate > 0
  GROUP BY c.short_code
)
SELECT a.code AS from_code, b.code AS to_code, b.rate / a.rate AS rate
FROM q a JOIN q b ON a.code IS DISTINCT FROM b.code
"""

WIDE_RATE_TABLE_SQL = """
WITH q AS (
  SELECT d.date, c.short_code, f.rate, f.fact_id
  FROM fact_exchange_rate f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_currency c ON f.currency_id = c.currency_id
  WHERE c.short_code IN ('EUR', 'GBP', 'JPY', 'CHF', 'CAD')
)
SELECT date,
  arg_max_null(rate, fact_id) FILTER (WHERE short_code = 'EUR') AS EUR,
  arg_max_null(rate, fact_id) FILTER (WHERE short_code = 'GBP') AS GBP,
  arg_max_null(rate, fact_id) FILTER (WHERE short_code = 'JPY') AS JPY,
  arg_max_null(rate, fact_id) FILTER (WHERE short_code = 'CHF') AS CHF,
  arg_max_null(rate, fact_id) FILTER (WHERE short_code = 'CAD') AS CAD
FROM q GROUP BY date
"""

MONTH_END_RATES_SQL = "WITH " + _VALUED + """
SELECT currency_id, CAST(date_trunc('month', date) AS DATE) AS month, any_value(currency_code) AS currency_code,
       max(date) AS date, arg_max(rate, (date, fact_id)) AS rate
FROM valued GROUP BY currency_id, month
"""

MONTHLY_RATE_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_exchange_rate WHERE rate IS NOT NULL),
v AS (
  SELECT f.fact_id, f.currency_id, f.rate, d.date, c.short_code AS currency_code
  FROM f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_currency c ON f.currency_id = c.currency_id
)
SELECT currency_id, CAST(date_trunc('month', date) AS DATE) AS month, any_value(currency_code) AS currency_code,
       arg_min(rate, (date, -fact_id)) AS open, arg_max(rate, (date, fact_id)) AS close,
       min(rate) AS low, max(rate) AS high, avg(rate) AS mean, count(DISTINCT date) AS days
FROM v GROUP BY currency_id, month
"""

YEARLY_RATE_RANGES_SQL = """
WITH g AS (
  SELECT c.short_code AS currency_code, CAST(year(d.date) AS INTEGER) AS year,
         max(f.rate) - min(f.rate) AS rate_range
  FROM fact_exchange_rate f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_currency c ON f.currency_id = c.currency_id
  GROUP BY 1, 2
)
SELECT currency_code, year, rate_range,
  CAST(row_number() OVER (PARTITION BY year ORDER BY rate_range DESC NULLS LAST,
                          currency_code ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

MAX_LOADED_DATE_SQL = """
SELECT (SELECT max(date) FROM dim_date) AS max_date,
       coalesce((SELECT max(date) FROM dim_date) + INTERVAL 1 DAY, DATE '1996-01-01')::DATE AS resume_date,
       coalesce((SELECT max(date_id) FROM dim_date), 0) AS max_date_id,
       coalesce((SELECT max(fact_id) FROM fact_exchange_rate), 0) AS max_fact_id
"""

DAILY_QUOTE_COUNTS_SQL = """
WITH pc AS (
  SELECT date_id, currency_id, bool_or(rate IS NOT NULL) AS any_rate
  FROM fact_exchange_rate GROUP BY date_id, currency_id
),
pd AS (SELECT date_id, count(*) AS quotes, count(*) FILTER (WHERE NOT any_rate) AS null_rates
       FROM pc GROUP BY date_id)
SELECT d.date_id, d.date, coalesce(pd.quotes, 0) AS quotes, coalesce(pd.null_rates, 0) AS null_rates
FROM dim_date d LEFT JOIN pd ON d.date_id = pd.date_id
"""

CURRENCY_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_exchange_rate),
dated AS (SELECT f.*, d.date FROM f JOIN dim_date d ON f.date_id = d.date_id),
days AS (SELECT DISTINCT currency_id, date FROM dated),
gaps AS (SELECT currency_id, date - lag(date) OVER (PARTITION BY currency_id ORDER BY date) AS gap FROM days),
stats AS (SELECT currency_id, min(date) AS first_date, max(date) AS last_date,
                 count(DISTINCT date) AS days, count(*) FILTER (WHERE rate IS NULL) AS null_rates
          FROM dated GROUP BY currency_id)
SELECT s.currency_id, c.short_code AS currency_code, s.first_date, s.last_date, s.days, s.null_rates,
       CAST(coalesce((SELECT max(gap) FROM gaps g WHERE g.currency_id = s.currency_id), 0) AS INTEGER) AS longest_gap
FROM stats s LEFT JOIN dim_currency c ON s.currency_id = c.currency_id
"""

DATE_COVERAGE_GAPS_SQL = """
WITH cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(date) FROM dim_date), (SELECT max(date) FROM dim_date),
                                     INTERVAL 1 DAY)) AS DATE) AS day
),
miss AS (SELECT day FROM cal WHERE isodow(day) <= 5 AND day NOT IN (SELECT date FROM dim_date)),
pres AS (SELECT day, (SELECT count(*) FROM cal c WHERE isodow(c.day) <= 5 AND c.day < m.day) AS wd_before FROM miss m),
isl AS (SELECT day, wd_before - row_number() OVER (ORDER BY day) AS run FROM pres)
SELECT min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS weekdays FROM isl GROUP BY run
"""

RATE_HISTORY_FILLED_SQL = """
WITH pts AS (
  SELECT d.date, arg_max(f.rate, f.fact_id) AS rate
  FROM fact_exchange_rate f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_currency c ON f.currency_id = c.currency_id
  WHERE c.short_code = 'EUR' AND f.rate IS NOT NULL GROUP BY d.date
),
cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(date) FROM pts), (SELECT max(date) FROM dim_date),
                                     INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT cal.date, p.rate, p.date AS source_date, p.date < cal.date AS filled
FROM cal ASOF JOIN pts p ON cal.date >= p.date
"""

INTEGRITY_VIOLATIONS_SQL = """
SELECT 'dim_currency' AS table_name, 'primary_key' AS rule,
  (SELECT count(*) - count(DISTINCT currency_id) FROM dim_currency) AS violations
UNION ALL SELECT 'dim_date', 'primary_key', (SELECT count(*) - count(DISTINCT date_id) FROM dim_date)
UNION ALL SELECT 'fact_exchange_rate', 'primary_key',
  (SELECT count(*) - count(DISTINCT fact_id) FROM fact_exchange_rate)
UNION ALL SELECT 'dim_currency', 'unique',
  (SELECT count(short_code) - count(DISTINCT short_code) FROM dim_currency)
UNION ALL SELECT 'dim_date', 'unique', (SELECT count(date) - count(DISTINCT date) FROM dim_date)
UNION ALL SELECT 'fact_exchange_rate', 'not_null_date_id',
  (SELECT count(*) FROM fact_exchange_rate WHERE date_id IS NULL)
UNION ALL SELECT 'fact_exchange_rate', 'not_null_currency_id',
  (SELECT count(*) FROM fact_exchange_rate WHERE currency_id IS NULL)
UNION ALL SELECT 'fact_exchange_rate', 'foreign_key_date_id',
  (SELECT count(*) FROM fact_exchange_rate WHERE date_id IS NOT NULL
     AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL))
UNION ALL SELECT 'fact_exchange_rate', 'foreign_key_currency_id',
  (SELECT count(*) FROM fact_exchange_rate WHERE currency_id IS NOT NULL
     AND currency_id NOT IN (SELECT currency_id FROM dim_currency WHERE currency_id IS NOT NULL))
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'dim_currency' AS table_name, currency_id AS key_value, count(*) AS rows FROM dim_currency
GROUP BY currency_id HAVING count(*) > 1 OR currency_id IS NULL
UNION ALL SELECT 'dim_date', date_id, count(*) FROM dim_date GROUP BY date_id HAVING count(*) > 1 OR date_id IS NULL
UNION ALL SELECT 'fact_exchange_rate', fact_id, count(*) FROM fact_exchange_rate
GROUP BY fact_id HAVING count(*) > 1 OR fact_id IS NULL
"""

UNIQUE_VIOLATIONS_SQL = """
SELECT 'dim_currency' AS table_name, short_code AS value, count(*) AS rows, list_sort(list(currency_id)) AS ids
FROM dim_currency WHERE short_code IS NOT NULL GROUP BY short_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', strftime(date, '%Y-%m-%d'), count(*), list_sort(list(date_id))
FROM dim_date WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
"""

ORPHAN_KEYS_SQL = """
SELECT f.fact_id, f.date_id, f.currency_id,
  CASE WHEN d_missing AND c_missing THEN 'both' WHEN d_missing THEN 'date' ELSE 'currency' END AS problem
FROM (SELECT *, (date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) AS d_missing,
             (currency_id IS NULL OR currency_id NOT IN (SELECT currency_id FROM dim_currency WHERE currency_id IS NOT NULL)) AS c_missing
      FROM fact_exchange_rate) f
WHERE d_missing OR c_missing
"""

FACT_GRAIN_VIOLATIONS_SQL = """
SELECT date_id, currency_id, count(DISTINCT fact_id) AS facts
FROM fact_exchange_rate WHERE date_id IS NOT NULL AND currency_id IS NOT NULL
GROUP BY date_id, currency_id HAVING count(DISTINCT fact_id) > 1
"""


# The run clock of the load queries: midnight UTC of the day after the last request.
RUN_TS = "(SELECT CAST(epoch(max(requested_date) + INTERVAL 1 DAY) AS BIGINT) FROM rate_fetches)"
# Resume point of the stored warehouse.
_RESUME = "(SELECT coalesce(max(date) + INTERVAL 1 DAY, DATE '1996-01-01') FROM dim_date)"

SNAPSHOT_QUOTES_SQL = "WITH " + status_ctes(run_ts=RUN_TS) + """
SELECT snapshot_id, pos, currency_code, rate, base_currency, date, timestamp FROM quotes
"""

LANDED_DEDUP_SQL = """
SELECT snapshot_id, requested_date, requested_base, fetched_at, http_status, body, error
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS k FROM rate_fetches) WHERE k = 1
"""

LOAD_STATUS_REPORT_SQL = "WITH " + status_ctes() + """
SELECT requested_base, CAST(date_trunc('month', requested_date) AS DATE) AS month, status,
       count(DISTINCT snapshot_id) AS requests
FROM status GROUP BY ALL
"""

UNMATCHED_CODES_SQL = "WITH " + status_ctes() + """
SELECT currency_code, count(*) AS quotes, min(date) AS first_date
FROM quotes WHERE status = 'loaded' AND requested_base = 'USD'
  AND currency_code NOT IN (SELECT short_code FROM dim_currency WHERE short_code IS NOT NULL)
GROUP BY currency_code
"""

UNMATCHED_CODE_TREND_SQL = "WITH " + status_ctes(dim_date=EMPTY_DATES) + """
, flagged AS (
  SELECT date, currency_code,
         currency_code NOT IN (SELECT short_code FROM dim_currency WHERE short_code IS NOT NULL) AS unknown
  FROM quotes WHERE status = 'loaded'
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS quotes,
       count(*) FILTER (WHERE unknown) AS unmatched,
       count(DISTINCT currency_code) FILTER (WHERE unknown) AS codes
FROM flagged GROUP BY 1
"""

BASE_COVERAGE_SQL = "WITH " + status_ctes(dim_date=EMPTY_DATES) + """
, req AS (SELECT requested_base, CAST(year(requested_date) AS INTEGER) AS year,
                 count(DISTINCT requested_date) AS requested_days FROM status GROUP BY 1, 2),
lo AS (SELECT requested_base, CAST(year(effective_date) AS INTEGER) AS year,
              count(DISTINCT effective_date) AS loaded_days
       FROM status WHERE status = 'loaded' GROUP BY 1, 2),
per_day AS (SELECT requested_base, requested_date,
                   bool_or(status IN ('duplicate', 'loaded')) AS reached FROM status GROUP BY 1, 2),
fa AS (SELECT requested_base, CAST(year(requested_date) AS INTEGER) AS year, count(*) AS failed_days
       FROM per_day WHERE NOT reached GROUP BY 1, 2)
SELECT r.requested_base, r.year, r.requested_days, coalesce(lo.loaded_days, 0) AS loaded_days,
       coalesce(fa.failed_days, 0) AS failed_days
FROM req r LEFT JOIN lo USING (requested_base, year) LEFT JOIN fa USING (requested_base, year)
"""

WEEKEND_DATE_SHIFTS_SQL = "WITH " + status_ctes() + """
SELECT CAST(isodow(requested_date) AS INTEGER) AS weekday,
       CAST(requested_date - body_date AS INTEGER) AS shift, count(*) AS requests
FROM status
WHERE status IN ('bad_rate', 'duplicate', 'loaded') AND has_date AND body_date IS NOT NULL
  AND requested_date <> body_date
GROUP BY 1, 2
"""

FETCH_LATENCY_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS k FROM rate_fetches) WHERE k = 1),
l AS (SELECT requested_base, CAST(year(requested_date) AS INTEGER) AS year,
             (epoch_us(fetched_at) - epoch_us(CAST(requested_date AS TIMESTAMP))) / 3600000000.0 AS lag_hours
      FROM d)
SELECT requested_base, year, count(*) AS requests, min(lag_hours) AS min_lag, max(lag_hours) AS max_lag,
       quantile_disc(lag_hours, 0.5) AS median_lag, count(*) FILTER (WHERE lag_hours > 48) AS late_requests
FROM l GROUP BY 1, 2
"""

_LOADED_FACTS = """
, loaded_dates AS (SELECT DISTINCT effective_date AS date FROM status
                   WHERE status = 'loaded' AND requested_base = 'USD'),
new_dates AS (SELECT date, {date_offset} + row_number() OVER (ORDER BY date) AS date_id FROM loaded_dates),
q AS (SELECT q.*, c.currency_id FROM quotes q JOIN dim_currency c ON q.currency_code = c.short_code
      WHERE q.status = 'loaded' AND q.requested_base = 'USD')
"""

WAREHOUSE_BACKFILL_SQL = ("WITH " + status_ctes(dim_date=EMPTY_DATES, run_ts=RUN_TS,
                                                 landed_filter="requested_base = 'USD'")
                          + _LOADED_FACTS.replace("{date_offset}", "0") + """
SELECT row_number() OVER (ORDER BY q.date, q.pos, q.currency_id) AS fact_id, d.date_id, q.currency_id,
       q.rate, q.base_currency, q.timestamp
FROM q JOIN new_dates d USING (date)
""")

_INCREMENTAL_FILTER = f"requested_base = 'USD' AND requested_date >= {_RESUME}"

INCREMENTAL_LOAD_SQL = ("WITH " + status_ctes(run_ts=RUN_TS, landed_filter=_INCREMENTAL_FILTER)
                        + _LOADED_FACTS.replace("{date_offset}",
                                                "(SELECT coalesce(max(date_id), 0) FROM dim_date)") + """
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_exchange_rate)
         + row_number() OVER (ORDER BY q.date, q.pos, q.currency_id) AS fact_id,
       d.date_id, q.currency_id, q.rate, q.base_currency, q.timestamp
FROM q JOIN new_dates d USING (date)
""")

DATE_DIMENSION_ROWS_SQL = ("WITH " + status_ctes(run_ts=RUN_TS, landed_filter=_INCREMENTAL_FILTER)
                           + _LOADED_FACTS.replace("{date_offset}",
                                                   "(SELECT coalesce(max(date_id), 0) FROM dim_date)") + """
SELECT date_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM new_dates
""")

PENDING_DAYS_SQL = f"""
SELECT r.request_id, CAST(g.d AS DATE) AS date, strftime(CAST(g.d AS DATE), '%Y-%m-%d') AS request_date
FROM load_requests r,
     generate_series(CAST((SELECT CASE WHEN max(date) IS NULL THEN NULL ELSE max(date) + INTERVAL 1 DAY END
                           FROM dim_date) AS TIMESTAMP),
                     CAST(r.as_of - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE r.mode = 'resume'
"""

MISSING_DAYS_SQL = """
WITH covered AS (
  SELECT DISTINCT d.date FROM dim_date d
  WHERE d.date_id IN (SELECT date_id FROM fact_exchange_rate WHERE date_id IS NOT NULL)
)
SELECT r.request_id, CAST(g.d AS DATE) AS date
FROM load_requests r,
     generate_series(CAST(coalesce(r.initial_date, DATE '1996-01-01') AS TIMESTAMP),
                     CAST(r.as_of - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE r.mode = 'gaps' AND CAST(g.d AS DATE) NOT IN (SELECT date FROM covered)
"""

CATALOG_RECORDS_SQL = """
WITH ok AS (
  SELECT fetch_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                         AND json_type(body, '$.response') = 'ARRAY' THEN body END AS b
  FROM catalog_fetches
),
items AS (
  SELECT fetch_id, CAST(e.key AS INTEGER) AS ord, e.value AS r
  FROM ok, json_each(json_extract(ok.b, '$.response')) e WHERE ok.b IS NOT NULL
)
SELECT fetch_id, ord,
  CAST(json_extract(r, '$.id') AS BIGINT) AS currency_id,
  json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.short_code') AS short_code,
  json_extract_string(r, '$.code') AS code,
  CAST(json_extract(r, '$.precision') AS INTEGER) AS precision,
  CAST(json_extract(r, '$.subunit') AS INTEGER) AS subunit,
  json_extract_string(r, '$.symbol') AS symbol,
  CAST(json_extract(r, '$.symbol_first') AS BOOLEAN) AS symbol_first,
  json_extract_string(r, '$.decimal_mark') AS decimal_mark,
  json_extract_string(r, '$.thousands_separator') AS thousands_separator
FROM items
"""

RATE_VERSIONS_SQL = "WITH " + status_ctes(dim_date=EMPTY_DATES) + """
, fetched AS (
  SELECT q.*, s.fetched_at FROM quotes q JOIN status s USING (snapshot_id) WHERE q.status IN ('loaded', 'duplicate')
),
moments AS (
  SELECT requested_base AS base, date, currency_code, fetched_at AS known_from,
         arg_max_null(rate, snapshot_id) AS rate, max(snapshot_id) AS snapshot_id
  FROM fetched GROUP BY 1, 2, 3, 4
),
changes AS (
  SELECT *, row_number() OVER k = 1 OR rate IS DISTINCT FROM lag(rate) OVER k AS changed
  FROM moments WINDOW k AS (PARTITION BY base, date, currency_code ORDER BY known_from)
)
SELECT base, date, currency_code, known_from,
       lead(known_from) OVER (PARTITION BY base, date, currency_code ORDER BY known_from) AS known_to, rate, snapshot_id
FROM changes WHERE changed
"""

DATED_CURRENCY_RATES_SQL = "WITH " + status_ctes(dim_date=EMPTY_DATES) + ", records AS (" + CATALOG_RECORDS_SQL + """),
faulty AS (
  SELECT fetch_id FROM records WHERE currency_id IS NOT NULL GROUP BY fetch_id, currency_id HAVING count(*) > 1
  UNION SELECT fetch_id FROM records WHERE short_code IS NOT NULL GROUP BY fetch_id, short_code HAVING count(*) > 1
),
catalogs AS (
  SELECT fetch_id, CAST(fetched_at AS DATE) AS day, row_number() OVER (ORDER BY fetched_at, fetch_id) AS n
  FROM catalog_fetches WHERE fetch_id IN (SELECT fetch_id FROM records) AND fetch_id NOT IN (SELECT fetch_id FROM faulty)
),
days AS (SELECT DISTINCT date FROM quotes WHERE status = 'loaded'),
meanings AS (
  SELECT d.date, r.currency_id, arg_max(r, c.n) AS r
  FROM days d JOIN catalogs c ON c.n = 1 OR c.day <= d.date JOIN records r USING (fetch_id)
  WHERE r.currency_id IS NOT NULL GROUP BY 1, 2
)
SELECT q.date, q.requested_base AS base, q.currency_code, m.currency_id, m.r.name AS name, q.rate, m.r.fetch_id AS fetch_id
FROM quotes q LEFT JOIN meanings m ON q.date = m.date AND q.currency_code = m.r.short_code
WHERE q.status = 'loaded'
"""

MONTHLY_CROSS_RATES_SQL = """
WITH quoted AS (
  SELECT d.date_id, d.date, short_code, rate
  FROM fact_exchange_rate JOIN dim_date d USING (date_id) JOIN dim_currency USING (currency_id)
  WHERE rate > 0 AND short_code IN ('EUR', 'GBP', 'JPY', 'CHF', 'CAD')
  GROUP BY ALL
)
SELECT CAST(date_trunc('month', a.date) AS DATE) AS month, b.short_code AS base_code, a.short_code AS currency_code,
       count(*) AS quotes, min(a.rate / b.rate) AS lowest, avg(a.rate / b.rate) AS average, max(a.rate / b.rate) AS highest
FROM quoted a JOIN quoted b USING (date_id) WHERE a.short_code != b.short_code
GROUP BY 1, 2, 3
"""
