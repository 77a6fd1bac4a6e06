"""Reference SQL (DuckDB dialect) for the report runs and the current-state merge.

Brute-force statements of the rows each run leaves behind, used by the test
suite; the library never executes them.
"""

from backstop.functions.dates import month_ends
from backstop.operators.reference_sql import (
    DEDUP_BY_KEY_SQL,
    GUARANTEE_REPORT_SQL,
    TYPED_TABLE_SQL,
    report_chain_sql,
)
from backstop.streaming.reference_sql import FEED_MESSAGES_CTE

GUARANTEE_REPORT_OVERWRITE_SQL = GUARANTEE_REPORT_SQL
REPORT_JDBC_APPEND_SQL = GUARANTEE_REPORT_SQL
SOURCE_JDBC_SCAN_SQL = TYPED_TABLE_SQL

GUARANTEE_REPORT_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({report_chain_sql(d)} SELECT * FROM report)" for d in month_ends("2024-02-29", "2025-06-30")
)

LEDGER_FILE_INGEST_SQL = """
SELECT * FROM txn_ledger
WHERE transaction_id IS NOT NULL AND guarantors IS NOT NULL AND sender_name IS NOT NULL
  AND receiver_name IS NOT NULL AND txn_type IS NOT NULL AND country IS NOT NULL AND currency IS NOT NULL
  AND amount IS NOT NULL AND status IS NOT NULL AND initiation_date IS NOT NULL AND partition_date IS NOT NULL
  AND regexp_full_match(partition_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(partition_date, '%Y-%m-%d') IS NOT NULL
"""

FEED_UPSERT_LEDGER_SQL = f"""
WITH {FEED_MESSAGES_CTE},
ledger_now AS ({DEDUP_BY_KEY_SQL}),
win AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY transaction_id
                                       ORDER BY updated_at DESC, received_at DESC, message_id DESC) AS rn
          FROM accepted) WHERE rn = 1)
SELECT transaction_id, guarantors, sender_name, receiver_name, txn_type, country, currency, amount, status,
       initiation_date, 'feed' AS source, updated_at
FROM win
UNION ALL
SELECT transaction_id, guarantors, sender_name, receiver_name, txn_type, country, currency, amount, status,
       initiation_date, 'ledger', NULL
FROM ledger_now WHERE transaction_id NOT IN (SELECT transaction_id FROM win)
"""
