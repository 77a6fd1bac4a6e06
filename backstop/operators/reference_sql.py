"""Reference SQL (DuckDB dialect) stating what the report-chain operators return.

Each constant is an independent, brute-force statement of one operator's
result over the source tables registered as views under their own names, with
the default parameters (report date 2025-02-25, status OPEN, one month back,
target EUR).  The test suite runs them in DuckDB and compares the Spark
results with them; the library itself never executes them.
"""

import datetime as _dt


def _lookback(d: str) -> str:
    day = _dt.date.fromisoformat(d)
    index = day.year * 12 + day.month - 2
    return _dt.date(index // 12, index % 12 + 1, 1).isoformat()


# Open transactions: status OPEN, initiated on or after the first day of the
# previous month, one row per id (newest partition_date, then the other
# columns ascending, nulls last).
_OPEN_T = """
open_txn AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY partition_date DESC, guarantors ASC NULLS LAST, sender_name ASC NULLS LAST,
               receiver_name ASC NULLS LAST, txn_type ASC NULLS LAST, country ASC NULLS LAST,
               currency ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST,
               initiation_date ASC NULLS LAST) AS rn
    FROM txn_ledger
    WHERE status = 'OPEN' AND initiation_date >= DATE '{lookback}')
  WHERE rn = 1
)"""

_REGISTRY_NOW_T = """
registry_now AS (
  SELECT receiver_account, min(country) AS country, partition_date
  FROM receiver_registry
  WHERE partition_date = (SELECT max(partition_date) FROM receiver_registry
                          WHERE partition_date <= '{d}')
  GROUP BY receiver_account, partition_date
)"""

_RATES_NOW_T = """
rates_now AS (
  SELECT from_currency, to_currency, min(rate) AS rate, partition_date
  FROM fx_rates
  WHERE partition_date = (SELECT max(partition_date) FROM fx_rates WHERE partition_date <= '{d}')
    AND to_currency = 'EUR'
  GROUP BY from_currency, to_currency, partition_date
)"""

D = "2025-02-25"
_OPEN = _OPEN_T.format(lookback=_lookback(D))
_REGISTRY_NOW = _REGISTRY_NOW_T.format(d=D)
_RATES_NOW = _RATES_NOW_T.format(d=D)

_REGISTERED = """
registered AS (
  SELECT t.* FROM open_txn t
  WHERE EXISTS (SELECT 1 FROM registry_now r
                WHERE r.receiver_account = t.receiver_name AND r.country = t.country)
)"""

_CONVERTED = """
converted AS (
  SELECT t.transaction_id, t.guarantors, t.sender_name, t.receiver_name, t.txn_type, t.country,
         t.currency, CAST(CAST(t.amount AS DECIMAL(38,4)) * r.rate AS DECIMAL(38,12)) AS amount,
         t.status, t.initiation_date, t.partition_date
  FROM registered t JOIN rates_now r ON t.currency = r.from_currency
)"""

# The fixed guarantor-list shape, anchored (RE2 syntax).
_WS = r"[ \t\r\n]*"
_ENTRY = (
    r"\{" + _WS + r'"NAME"' + _WS + ":" + _WS + r'"[^"]*"' + _WS + "," + _WS + r'"PERCENTAGE"' + _WS + ":"
    + _WS + r"-?[0-9]+(\.[0-9]+)?" + _WS + r"\}"
)
STRICT_LIST_RE2 = _WS + r"\[" + _WS + "(" + _ENTRY + "(" + _WS + "," + _WS + _ENTRY + ")*)?" + _WS + r"\]" + _WS

_STRICT = f"""
strict AS (
  SELECT *,
    CASE WHEN regexp_full_match(guarantors, '{STRICT_LIST_RE2}') THEN
      list_transform(
        list_zip(regexp_extract_all(guarantors, '"NAME"[ \\t\\r\\n]*:[ \\t\\r\\n]*"[ \\t\\r\\n]*([^"]*)"', 1),
                 regexp_extract_all(guarantors, '"PERCENTAGE"[ \\t\\r\\n]*:[ \\t\\r\\n]*(-?[0-9]+(\\.[0-9]+)?)', 1)),
        lambda x: {{'name': x[1], 'percentage': TRY_CAST(x[2] AS DECIMAL(20,10))}})
    END AS parsed
  FROM txn_ledger
)"""

STATUS_FILTER_SQL = "SELECT * FROM txn_ledger WHERE status = 'OPEN'"
MONTH_LOOKBACK_SQL = "SELECT * FROM txn_ledger WHERE initiation_date >= DATE '2025-01-01'"
PARTITION_CUTOFF_SQL = "SELECT * FROM txn_ledger WHERE partition_date <= '2025-02-25'"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM txn_ledger"
TYPED_TABLE_SQL = (
    "SELECT transaction_id, guarantors, sender_name, receiver_name, txn_type, country, currency, "
    "CAST(amount AS DECIMAL(17,4)) AS amount, status, CAST(initiation_date AS DATE) AS initiation_date, "
    "CAST(partition_date AS VARCHAR) AS partition_date FROM txn_ledger"
)
DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY partition_date DESC, guarantors ASC NULLS LAST, sender_name ASC NULLS LAST,
             receiver_name ASC NULLS LAST, txn_type ASC NULLS LAST, country ASC NULLS LAST,
             currency ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST,
             initiation_date ASC NULLS LAST) AS rn
  FROM txn_ledger)
WHERE rn = 1
"""
OPEN_TRANSACTIONS_SQL = f"WITH {_OPEN} SELECT * FROM open_txn"
CURRENT_REGISTRY_SQL = f"WITH {_REGISTRY_NOW} SELECT receiver_account, country, partition_date FROM registry_now"
CURRENT_RATES_SQL = f"WITH {_RATES_NOW} SELECT from_currency, to_currency, rate, partition_date FROM rates_now"
SNAPSHOT_DATE_SQL = """
WITH r AS (SELECT max(partition_date) AS d FROM receiver_registry WHERE partition_date <= '2025-02-25'),
     f AS (SELECT max(partition_date) AS d FROM fx_rates WHERE partition_date <= '2025-02-25')
SELECT 'receiver_registry' AS table_name, (SELECT d FROM r) AS snapshot_date,
       (SELECT count(*) FROM receiver_registry WHERE partition_date = (SELECT d FROM r)) AS snapshot_rows
UNION ALL
SELECT 'fx_rates', (SELECT d FROM f),
       (SELECT count(*) FROM fx_rates WHERE partition_date = (SELECT d FROM f))
"""
REGISTERED_RECEIVERS_SQL = f"WITH {_OPEN}, {_REGISTRY_NOW}, {_REGISTERED} SELECT * FROM registered"
REGISTERED_RECEIVERS_ANY_SNAPSHOT_SQL = f"""
WITH {_OPEN}
SELECT t.* FROM open_txn t
WHERE EXISTS (SELECT 1 FROM receiver_registry r
              WHERE r.receiver_account = t.receiver_name AND r.country = t.country
                AND r.partition_date <= '2025-02-25')
"""
CONVERT_CURRENCY_SQL = f"WITH {_OPEN}, {_REGISTRY_NOW}, {_RATES_NOW}, {_REGISTERED}, {_CONVERTED} SELECT * FROM converted"
PARSE_GUARANTORS_STRICT_SQL = f"WITH {_STRICT} SELECT transaction_id, partition_date, parsed AS guarantors FROM strict"

_ALLOCATIONS = f"""
{_STRICT.replace('FROM txn_ledger', 'FROM converted').replace('strict AS', 'conv_strict AS')},
allocations AS (
  SELECT transaction_id, e.name AS guarantor_name, CAST(e.percentage AS DOUBLE) AS share, country, currency,
         txn_type, partition_date, CAST(amount AS DOUBLE) * CAST(e.percentage AS DOUBLE) AS amount, initiation_date,
         amount AS converted_amount
  FROM (SELECT *, unnest(parsed) AS e FROM conv_strict)
)"""
_ALLOC_CHAIN = f"WITH {_OPEN}, {_REGISTRY_NOW}, {_RATES_NOW}, {_REGISTERED}, {_CONVERTED}, {_ALLOCATIONS}"

ALLOCATE_GUARANTORS_SQL = f"""{_ALLOC_CHAIN}
SELECT transaction_id, guarantor_name, share, country, currency, txn_type, partition_date, amount FROM allocations
"""


def _pivot_select(source: str, d: str = D) -> str:
    cols = []
    for c in ("a", "b", "c", "d"):
        cond = f"lower(txn_type) = 'class_{c}'"
        cols.append(f"coalesce(sum(amount) FILTER (WHERE {cond}), 0)::DOUBLE AS class_{c}_sum")
        cols.append(f"coalesce(avg(amount) FILTER (WHERE {cond}), 0)::DOUBLE AS class_{c}_avg")
    return (
        f"SELECT guarantor_name, country, '{d}' AS partition_date, " + ", ".join(cols)
        + f" FROM {source} GROUP BY guarantor_name, country"
    )


CLASS_PIVOT_SQL = f"{_ALLOC_CHAIN} {_pivot_select('allocations')}"
GUARANTEE_REPORT_SQL = CLASS_PIVOT_SQL

# Shared chain for the operators built on top of the report chain.
ALLOCATION_CHAIN_SQL = _ALLOC_CHAIN
CONVERTED_CHAIN_SQL = f"WITH {_OPEN}, {_REGISTRY_NOW}, {_RATES_NOW}, {_REGISTERED}, {_CONVERTED}"
OPEN_CHAIN_SQL = f"WITH {_OPEN}"
REGISTERED_CHAIN_SQL = f"WITH {_OPEN}, {_REGISTRY_NOW}, {_REGISTERED}"
REPORT_CHAIN_SQL = f"{_ALLOC_CHAIN}, report AS ({_pivot_select('allocations')})"
STRICT_CHAIN_SQL = f"WITH {_STRICT}"


def report_chain_sql(d: str) -> str:
    """CTEs up to ``report`` (the DataFrame-rules report) for report date ``d``."""
    return (
        "WITH "
        + ", ".join(
            [_OPEN_T.format(lookback=_lookback(d)), _REGISTRY_NOW_T.format(d=d), _RATES_NOW_T.format(d=d),
             _REGISTERED, _CONVERTED, _ALLOCATIONS]
        )
        + f", report AS ({_pivot_select('allocations', d)})"
    )


_TOTAL = "(class_a_sum + class_b_sum + class_c_sum + class_d_sum)"

TOP_GUARANTORS_SQL = f"""{REPORT_CHAIN_SQL}
SELECT country, rank::INTEGER AS rank, guarantor_name, total FROM (
  SELECT country, guarantor_name, {_TOTAL} AS total,
         row_number() OVER (PARTITION BY country ORDER BY {_TOTAL} DESC, guarantor_name ASC) AS rank
  FROM report)
WHERE rank <= 10
"""

GUARANTOR_CONCENTRATION_SQL = f"""{REPORT_CHAIN_SQL}
SELECT country, count(*) AS guarantors, sum({_TOTAL}) AS country_total,
       CASE WHEN sum({_TOTAL}) <> 0 THEN max({_TOTAL}) / sum({_TOTAL}) END AS top_share,
       CASE WHEN sum({_TOTAL}) <> 0 THEN sum({_TOTAL} * {_TOTAL}) / (sum({_TOTAL}) * sum({_TOTAL})) END AS hhi
FROM report GROUP BY country
"""

EXPOSURE_ROLLUP_SQL = f"""{ALLOCATION_CHAIN_SQL}
SELECT CASE GROUPING(country, txn_class) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level,
       country, txn_class, count(*) AS allocations, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM (SELECT *, lower(txn_type) AS txn_class FROM allocations)
GROUP BY ROLLUP (country, txn_class)
"""

EXPOSURE_CUBE_SQL = f"""{ALLOCATION_CHAIN_SQL}
SELECT GROUPING(country, currency, txn_class)::INTEGER AS grouping_id, country, currency, txn_class,
       count(*) AS allocations, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM (SELECT *, lower(txn_type) AS txn_class FROM allocations)
GROUP BY CUBE (country, currency, txn_class)
"""

RECEIVER_EXPOSURE_SQL = f"""{ALLOCATION_CHAIN_SQL}
SELECT c.receiver_name, c.country, count(*) AS transactions,
       coalesce(sum(CAST(c.amount AS DOUBLE)), 0) AS amount_eur,
       coalesce(sum(a.g), 0) AS guaranteed_eur,
       coalesce(max(n.guarantors), 0) AS guarantors
FROM converted c
LEFT JOIN (SELECT transaction_id, sum(amount) AS g FROM allocations GROUP BY transaction_id) a
  ON a.transaction_id = c.transaction_id
LEFT JOIN (SELECT c2.receiver_name, c2.country, count(DISTINCT al.guarantor_name) AS guarantors
           FROM allocations al JOIN converted c2 ON al.transaction_id = c2.transaction_id
           GROUP BY c2.receiver_name, c2.country) n
  ON n.receiver_name IS NOT DISTINCT FROM c.receiver_name AND n.country IS NOT DISTINCT FROM c.country
GROUP BY c.receiver_name, c.country
"""

SENDER_RECEIVER_FLOWS_SQL = f"""{CONVERTED_CHAIN_SQL}
SELECT sender_name, receiver_name, count(*) AS transactions,
       coalesce(sum(CAST(amount AS DOUBLE)), 0) AS amount_eur,
       min(initiation_date) AS first_initiation, max(initiation_date) AS last_initiation
FROM converted GROUP BY sender_name, receiver_name
"""

EXPOSURE_BY_INITIATION_MONTH_SQL = f"""{ALLOCATION_CHAIN_SQL}
SELECT guarantor_name, CAST(date_trunc('month', initiation_date) AS DATE) AS initiation_month,
       count(*) AS allocations, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM allocations GROUP BY 1, 2
"""

GUARANTOR_CO_EXPOSURE_SQL = f"""{ALLOCATION_CHAIN_SQL},
names AS (SELECT DISTINCT transaction_id, guarantor_name, converted_amount FROM allocations)
SELECT a.guarantor_name AS guarantor_a, b.guarantor_name AS guarantor_b, count(*) AS transactions,
       coalesce(sum(CAST(a.converted_amount AS DOUBLE)), 0) AS amount_eur
FROM names a JOIN names b ON a.transaction_id = b.transaction_id AND a.guarantor_name < b.guarantor_name
GROUP BY 1, 2
"""

APPROX_TOP_RECEIVERS_SQL = """
SELECT receiver_name, count(*) AS approx_rows FROM txn_ledger WHERE receiver_name IS NOT NULL
GROUP BY receiver_name ORDER BY approx_rows DESC, receiver_name ASC LIMIT 20
"""

_D0 = "2025-01-31"
EXPOSURE_MONTH_OVER_MONTH_SQL = f"""
WITH now AS ({report_chain_sql(D)} SELECT guarantor_name, country, {_TOTAL} AS t FROM report),
     before AS ({report_chain_sql(_D0)} SELECT guarantor_name, country, {_TOTAL} AS t FROM report)
SELECT coalesce(now.guarantor_name, before.guarantor_name) AS guarantor_name,
       coalesce(now.country, before.country) AS country,
       coalesce(now.t, 0) AS total_now, coalesce(before.t, 0) AS total_before,
       coalesce(now.t, 0) - coalesce(before.t, 0) AS delta
FROM now FULL OUTER JOIN before
  ON now.guarantor_name = before.guarantor_name AND now.country = before.country
"""

LATE_LOADS_EFFECT_SQL = f"""{OPEN_CHAIN_SQL}
SELECT transaction_id, initiation_date, partition_date,
       CAST(date_diff('day', DATE '{D}', CAST(partition_date AS DATE)) AS INTEGER) AS lag_days
FROM open_txn WHERE partition_date > '{D}'
"""

REPORT_STAGE_COUNTS_SQL = f"""{REPORT_CHAIN_SQL}
SELECT 'read' AS stage, 1 AS step, (SELECT count(*) FROM txn_ledger) AS row_count
UNION ALL SELECT 'filtered', 2, (SELECT count(*) FROM txn_ledger
                                 WHERE status = 'OPEN' AND initiation_date >= DATE '{_lookback(D)}')
UNION ALL SELECT 'deduplicated', 3, (SELECT count(*) FROM open_txn)
UNION ALL SELECT 'registered', 4, (SELECT count(*) FROM registered)
UNION ALL SELECT 'converted', 5, (SELECT count(*) FROM converted)
UNION ALL SELECT 'allocations', 6, (SELECT count(*) FROM allocations)
UNION ALL SELECT 'reported', 7, (SELECT count(*) FROM report)
"""

UNREGISTERED_RECEIVERS_SQL = f"""WITH {_OPEN}, {_REGISTRY_NOW}
SELECT t.receiver_name, t.country, count(*) AS transactions,
       bool_or(r2.receiver_account IS NOT NULL) AS account_listed
FROM open_txn t
LEFT JOIN registry_now r2 ON r2.receiver_account = t.receiver_name
WHERE NOT EXISTS (SELECT 1 FROM registry_now r
                  WHERE r.receiver_account = t.receiver_name AND r.country = t.country)
GROUP BY t.receiver_name, t.country
"""

UNCONVERTED_TRANSACTIONS_SQL = f"""WITH {_OPEN}, {_REGISTRY_NOW}, {_RATES_NOW}, {_REGISTERED}
SELECT currency, count(*) AS transactions, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS amount
FROM registered t
WHERE NOT EXISTS (SELECT 1 FROM rates_now r WHERE r.from_currency = t.currency)
GROUP BY currency
"""

RATE_ASOF_CONVERSION_SQL = f"""WITH {_OPEN}, {_REGISTRY_NOW}, {_REGISTERED},
eur AS (SELECT from_currency, partition_date, min(rate) AS rate FROM fx_rates
        WHERE to_currency = 'EUR' AND rate IS NOT NULL GROUP BY 1, 2)
SELECT t.transaction_id, t.currency, t.initiation_date, e.partition_date AS rate_date, e.rate,
       CAST(CAST(t.amount AS DECIMAL(38,4)) * e.rate AS DECIMAL(38,12)) AS amount_eur
FROM registered t
JOIN eur e ON e.from_currency = t.currency
 AND e.partition_date = (SELECT max(e2.partition_date) FROM eur e2
                         WHERE e2.from_currency = t.currency
                           AND e2.partition_date <= strftime(t.initiation_date, '%Y-%m-%d'))
"""

_CHECKS = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'null_{c}' END" for c in (
        "transaction_id", "guarantors", "sender_name", "receiver_name", "txn_type", "country", "currency",
        "amount", "status", "initiation_date", "partition_date")]
    + [
        "CASE WHEN NOT coalesce(regexp_full_match(partition_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_partition_date' END",
        "CASE WHEN coalesce(regexp_full_match(partition_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL, false) "
        "AND CAST(try_strptime(partition_date, '%Y-%m-%d') AS DATE) < initiation_date THEN 'loaded_before_initiation' END",
        "CASE WHEN guarantors IS NOT NULL AND parsed IS NULL THEN 'bad_guarantors' END",
        "CASE WHEN len(parsed) > 0 AND list_sum(list_transform(parsed, lambda e: e.percentage)) <> 1 "
        "THEN 'shares_not_one' END",
        "CASE WHEN list_bool_or(list_transform(parsed, lambda e: e.percentage < 0)) THEN 'negative_share' END",
        "CASE WHEN txn_type IS NOT NULL AND lower(txn_type) NOT IN ('class_a', 'class_b', 'class_c', 'class_d') "
        "THEN 'unknown_class' END",
    ]
)

LEDGER_ROW_CHECKS_SQL = f"""{STRICT_CHAIN_SQL}
SELECT transaction_id, partition_date, v AS violations FROM (
  SELECT transaction_id, partition_date,
         list_sort(list_distinct(list_filter([{_CHECKS}], lambda x: x IS NOT NULL))) AS v
  FROM strict)
WHERE len(v) > 0
"""

SHARE_TOTAL_CHECK_SQL = f"""{STRICT_CHAIN_SQL}
SELECT transaction_id, partition_date, CAST(len(parsed) AS INTEGER) AS entries,
       CAST(list_sum(list_transform(parsed, lambda e: e.percentage)) AS DECIMAL(38,10)) AS share_total,
       list_min(list_transform(parsed, lambda e: e.percentage)) AS min_share,
       CAST(len(list_distinct(list_transform(parsed, lambda e: e.name))) AS INTEGER) AS distinct_names
FROM strict
WHERE len(parsed) > 0 AND list_sum(list_transform(parsed, lambda e: e.percentage)) <> 1
"""

DUPLICATE_ID_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM txn_ledger
           GROUP BY ALL),
last AS (SELECT transaction_id, max(partition_date) AS last_pd FROM txn_ledger GROUP BY 1)
SELECT v.transaction_id, sum(copies)::BIGINT AS loads, count(*)::BIGINT AS versions,
       min(partition_date) AS first_partition_date, max(partition_date) AS last_partition_date,
       list_sort(list_distinct(list(status))) AS statuses,
       coalesce(min(amount) <> max(amount), false) AS amount_changed,
       sum(CASE WHEN partition_date = last.last_pd THEN 1 ELSE 0 END) > 1 AS same_day_conflict
FROM v JOIN last USING (transaction_id)
GROUP BY v.transaction_id
HAVING count(*) >= 2
"""

REGISTRY_MULTI_COUNTRY_SQL = """
SELECT partition_date, receiver_account, list_sort(list(DISTINCT country)) AS countries, min(country) AS kept_country
FROM receiver_registry GROUP BY 1, 2 HAVING count(DISTINCT country) >= 2
"""

RATE_SNAPSHOT_GAPS_SQL = """
WITH dates AS (SELECT DISTINCT partition_date FROM fx_rates),
prev AS (SELECT partition_date, lag(partition_date) OVER (ORDER BY partition_date) AS previous_date FROM dates),
eur AS (SELECT * FROM fx_rates WHERE to_currency = 'EUR'),
cur AS (SELECT partition_date, from_currency, count(DISTINCT rate) AS n, bool_or(rate IS NULL) AS has_null
        FROM eur GROUP BY 1, 2)
SELECT partition_date, from_currency, 'conflicting' AS issue FROM cur WHERE n >= 2
UNION ALL SELECT partition_date, from_currency, 'null_rate' FROM cur WHERE has_null
UNION ALL
SELECT p.partition_date, c.from_currency, 'missing' FROM prev p JOIN cur c ON c.partition_date = p.previous_date
WHERE NOT EXISTS (SELECT 1 FROM cur c2 WHERE c2.partition_date = p.partition_date
                  AND c2.from_currency = c.from_currency)
UNION ALL
SELECT partition_date, NULL, 'no_target' FROM dates d
WHERE NOT EXISTS (SELECT 1 FROM eur WHERE eur.partition_date = d.partition_date)
"""

REGISTRY_CHANGES_SQL = """
WITH dates AS (SELECT DISTINCT partition_date FROM receiver_registry),
steps AS (SELECT partition_date, lag(partition_date) OVER (ORDER BY partition_date) AS previous_date FROM dates),
pairs AS (SELECT DISTINCT partition_date, receiver_account, country FROM receiver_registry)
SELECT s.partition_date, s.previous_date, p.receiver_account, p.country, 'added' AS change
FROM steps s JOIN pairs p ON p.partition_date = s.partition_date
WHERE s.previous_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM pairs q WHERE q.partition_date = s.previous_date
    AND q.receiver_account = p.receiver_account AND q.country = p.country)
UNION ALL
SELECT s.partition_date, s.previous_date, p.receiver_account, p.country, 'removed'
FROM steps s JOIN pairs p ON p.partition_date = s.previous_date
WHERE NOT EXISTS (
  SELECT 1 FROM pairs q WHERE q.partition_date = s.partition_date
    AND q.receiver_account = p.receiver_account AND q.country = p.country)
"""

REGISTRY_VALIDITY_SQL = """
WITH dates AS (SELECT partition_date, row_number() OVER (ORDER BY partition_date) AS i
               FROM (SELECT DISTINCT partition_date FROM receiver_registry)),
pairs AS (SELECT DISTINCT r.receiver_account, r.country, d.i, d.partition_date
          FROM receiver_registry r JOIN dates d USING (partition_date)),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY receiver_account, country ORDER BY i) AS run FROM pairs),
g AS (SELECT receiver_account, country, min(partition_date) AS valid_from, count(*) AS snapshots, max(i) AS last_i
      FROM runs GROUP BY receiver_account, country, run)
SELECT g.receiver_account, g.country, g.valid_from, d.partition_date AS valid_to, CAST(g.snapshots AS INTEGER) AS snapshots
FROM g LEFT JOIN dates d ON d.i = g.last_i + 1
"""

TRANSACTION_STATUS_HISTORY_SQL = """
WITH f AS (SELECT transaction_id, status,
                  row_number() OVER (PARTITION BY transaction_id ORDER BY partition_date ASC, status ASC NULLS LAST) AS rf,
                  row_number() OVER (PARTITION BY transaction_id ORDER BY partition_date DESC, status ASC NULLS LAST) AS rl
           FROM txn_ledger)
SELECT t.transaction_id, count(*) AS loads,
       (SELECT status FROM f WHERE f.transaction_id = t.transaction_id AND rf = 1) AS first_status,
       (SELECT status FROM f WHERE f.transaction_id = t.transaction_id AND rl = 1) AS last_status,
       min(CASE WHEN status = 'CLOSED' THEN partition_date END) AS closed_date,
       coalesce(max(CASE WHEN status = 'OPEN' THEN partition_date END)
                > min(CASE WHEN status = 'CLOSED' THEN partition_date END), false) AS reopened
FROM txn_ledger t GROUP BY t.transaction_id
"""

RATE_DAILY_CHANGE_SQL = """
WITH r AS (SELECT from_currency, partition_date, min(rate) AS rate FROM fx_rates
           WHERE to_currency = 'EUR' AND rate IS NOT NULL GROUP BY 1, 2)
SELECT from_currency, partition_date, rate,
       lag(partition_date) OVER w AS previous_date, lag(rate) OVER w AS previous_rate,
       (CAST(rate AS DOUBLE) / CAST(lag(rate) OVER w AS DOUBLE) - 1) * 100 AS change_pct
FROM r WINDOW w AS (PARTITION BY from_currency ORDER BY partition_date)
"""

PARTITION_LAG_PROFILE_SQL = """
SELECT CAST(date_diff('day', initiation_date, CAST(try_strptime(partition_date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS row_count, count(DISTINCT transaction_id) AS ids
FROM txn_ledger
WHERE regexp_full_match(partition_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1
"""

GUARANTOR_CLUSTERS_SQL = f"""{STRICT_CHAIN_SQL},
lists AS (SELECT list_distinct(list_transform(parsed, lambda e: e.name)) AS names FROM strict WHERE len(parsed) > 0),
nodes AS (SELECT DISTINCT unnest(names) AS node FROM lists),
pairs AS (SELECT DISTINCT list_min(names) AS a, unnest(names) AS b FROM lists),
edges AS (SELECT a AS src, b AS dst FROM pairs WHERE a <> b UNION SELECT b, a FROM pairs WHERE a <> b),
reach(node, other) AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.dst FROM r JOIN edges e ON e.src = r.other)
  SELECT * FROM r),
comp AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node AS guarantor_name, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM comp
"""

# Lower medians (the value at rank ceil(n/2)), as an exact quantile sketch
# returns them for groups below its accuracy.
AMOUNT_ANOMALY_SCORES_SQL = f"""
WITH cur AS ({DEDUP_BY_KEY_SQL}),
rows AS (SELECT transaction_id, sender_name, currency, CAST(amount AS DOUBLE) AS amount FROM cur WHERE amount IS NOT NULL),
med AS (SELECT sender_name, currency, count(*) AS history_rows, quantile_disc(amount, 0.5) AS median_amount
        FROM rows GROUP BY 1, 2),
wm AS (SELECT r.*, m.history_rows, m.median_amount FROM rows r
       JOIN med m ON r.sender_name IS NOT DISTINCT FROM m.sender_name AND r.currency IS NOT DISTINCT FROM m.currency),
mad AS (SELECT sender_name, currency, quantile_disc(abs(amount - median_amount), 0.5) AS mad FROM wm GROUP BY 1, 2)
SELECT w.transaction_id, w.sender_name, w.currency, w.amount, w.history_rows, w.median_amount, d.mad,
       CASE WHEN d.mad > 0 THEN 0.6745 * (w.amount - w.median_amount) / d.mad
            WHEN w.amount = w.median_amount THEN 0.0 END AS score,
       coalesce(abs(CASE WHEN d.mad > 0 THEN 0.6745 * (w.amount - w.median_amount) / d.mad
                         WHEN w.amount = w.median_amount THEN 0.0 END) > 3.5, false) AS is_outlier
FROM wm w JOIN mad d ON w.sender_name IS NOT DISTINCT FROM d.sender_name AND w.currency IS NOT DISTINCT FROM d.currency
"""

UNCOVERED_EXPOSURE_SQL = f"""{ALLOCATION_CHAIN_SQL},
per_txn AS (
  SELECT c.transaction_id, c.country, coalesce(CAST(c.amount AS DOUBLE), 0) AS amount,
         coalesce((SELECT sum(a.amount) FROM allocations a WHERE a.transaction_id = c.transaction_id), 0) AS g,
         EXISTS (SELECT 1 FROM allocations a WHERE a.transaction_id = c.transaction_id) AS backed
  FROM converted c)
SELECT country, count(*) AS transactions, count(*) FILTER (WHERE NOT backed) AS unbacked_transactions,
       sum(amount) AS amount_eur, sum(g) AS guaranteed_eur, sum(amount) - sum(g) AS uncovered_eur
FROM per_txn GROUP BY country
"""
