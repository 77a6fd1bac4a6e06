"""Reference SQL (DuckDB dialect) for the feed views, over the raw ``txn_feed``.

Brute-force statements of what each feed view returns, used by the test
suite to check the Spark jobs; the library never executes them.
"""

_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

# First delivery per message id, then the payload rules.
FEED_MESSAGES_CTE = f"""
first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, feed_offset) AS rn FROM txn_feed)
  WHERE rn = 1
),
checked AS (
  SELECT *,
    coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' AS is_obj
  FROM first
),
parsed AS (
  SELECT message_id, feed_offset, received_at, source_file, payload, is_obj,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.transaction_id') END AS transaction_id,
    CASE WHEN is_obj AND json_type(payload, '$.guarantors') = 'VARCHAR' THEN json_extract_string(payload, '$.guarantors')
         WHEN is_obj AND json_type(payload, '$.guarantors') = 'ARRAY' THEN json_extract(payload, '$.guarantors')::VARCHAR END
      AS guarantors,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.sender_name') END AS sender_name,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.receiver_name') END AS receiver_name,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.txn_type') END AS txn_type,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.country') END AS country,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.currency') END AS currency,
    CASE WHEN is_obj AND json_type(payload, '$.amount') IN {_NUMERIC}
         THEN TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(17,4)) END AS amount,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.status') END AS status,
    CASE WHEN is_obj AND json_type(payload, '$.initiation_date') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(payload, '$.initiation_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(json_extract_string(payload, '$.initiation_date') AS DATE) END AS initiation_date,
    CASE WHEN is_obj AND json_type(payload, '$.updated_at') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(payload, '$.updated_at'),
                                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|\\+00:00)')
         THEN TRY_CAST(json_extract_string(payload, '$.updated_at') AS TIMESTAMPTZ) END AS updated_at,
    CASE WHEN is_obj THEN
      json_type(payload, '$.transaction_id') = 'VARCHAR' AND json_type(payload, '$.sender_name') = 'VARCHAR'
      AND json_type(payload, '$.receiver_name') = 'VARCHAR' AND json_type(payload, '$.txn_type') = 'VARCHAR'
      AND json_type(payload, '$.country') = 'VARCHAR' AND json_type(payload, '$.currency') = 'VARCHAR'
      AND json_type(payload, '$.status') = 'VARCHAR' END AS texts_ok
  FROM checked
),
accepted AS (
  SELECT message_id, transaction_id, guarantors, sender_name, receiver_name, txn_type, country, currency, amount,
         status, initiation_date, updated_at, received_at,
         strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS partition_date
  FROM parsed
  WHERE is_obj AND texts_ok AND guarantors IS NOT NULL AND amount IS NOT NULL
    AND initiation_date IS NOT NULL AND updated_at IS NOT NULL
)"""

FEED_STREAM_INGEST_SQL = f"WITH {FEED_MESSAGES_CTE} SELECT * FROM accepted"

FEED_DEDUP_STREAM_SQL = """
SELECT message_id, count(DISTINCT feed_offset) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT source_file) AS files,
       coalesce(count(DISTINCT payload) > 1, false) AS payload_varies
FROM txn_feed GROUP BY message_id
"""

FEED_CURRENT_STATUS_SQL = f"""WITH {FEED_MESSAGES_CTE}
SELECT transaction_id,
       arg_max(status, (updated_at, received_at, message_id)) AS status,
       arg_max(amount, (updated_at, received_at, message_id)) AS amount,
       max(updated_at) AS updated_at, count(*) AS messages
FROM accepted GROUP BY transaction_id
"""

FEED_WINDOW_VOLUME_SQL = f"""WITH {FEED_MESSAGES_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, updated_at) AS window_start, country, count(*) AS messages,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount
FROM accepted GROUP BY 1, 2
"""

_LAG = "(epoch_us(received_at) - epoch_us(updated_at)) / 1000000.0"

FEED_LATE_ARRIVALS_SQL = f"""WITH {FEED_MESSAGES_CTE}
SELECT message_id, transaction_id, updated_at, received_at, CAST(floor({_LAG}) AS BIGINT) AS lateness_seconds
FROM accepted WHERE {_LAG} > 3600
"""

FEED_ARRIVAL_LAG_STATS_SQL = f"""WITH {FEED_MESSAGES_CTE}
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day, count(*) AS messages,
       avg({_LAG}) AS mean_lag_seconds, max({_LAG}) AS max_lag_seconds,
       count(*) FILTER (WHERE {_LAG} > 3600) AS late_messages
FROM accepted GROUP BY 1
"""

FEED_FILE_AUDIT_SQL = f"""WITH {FEED_MESSAGES_CTE},
offs AS (SELECT DISTINCT source_file, feed_offset, message_id, received_at FROM txn_feed),
first_seen AS (SELECT message_id, min(received_at) AS fr FROM txn_feed GROUP BY 1)
SELECT o.source_file,
       (SELECT count(*) FROM txn_feed t WHERE t.source_file = o.source_file) AS row_count,
       count(*) AS offsets,
       (SELECT count(*) FROM txn_feed t WHERE t.source_file = o.source_file) - count(*) AS relisted,
       count(*) FILTER (WHERE o.received_at > f.fr) AS redelivered,
       count(*) FILTER (WHERE o.message_id NOT IN (SELECT message_id FROM accepted)) AS rejected
FROM offs o JOIN first_seen f USING (message_id)
GROUP BY o.source_file
"""
