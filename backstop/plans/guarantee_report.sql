-- Guarantor exposure report under the SQL front end's rules, as one statement.
-- Inputs are bound as {txn_ledger}, {receiver_registry} and {fx_rates};
-- parameters :report_date, :status, :months_back and :target are bound markers.
WITH open_rows AS (
  SELECT *
  FROM {txn_ledger}
  WHERE status = :status
    AND initiation_date >= add_months(trunc(to_date(:report_date), 'MM'), -:months_back)
),
-- One row per id: newest partition_date (text order), then the smallest of
-- the other columns, nulls last.
latest AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY partition_date DESC NULLS LAST, guarantors ASC NULLS LAST, sender_name ASC NULLS LAST,
                    receiver_name ASC NULLS LAST, txn_type ASC NULLS LAST, country ASC NULLS LAST,
                    currency ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST,
                    initiation_date ASC NULLS LAST) AS load
  FROM open_rows
),
open_txn AS (
  SELECT transaction_id, guarantors, receiver_name, txn_type, country, currency, amount, partition_date
  FROM latest
  WHERE load = 1 AND partition_date <= :report_date
),
registry_now AS (
  SELECT receiver_account, min(country) AS country
  FROM {receiver_registry}
  WHERE partition_date = (SELECT max(partition_date) FROM {receiver_registry}
                          WHERE partition_date <= :report_date)
  GROUP BY receiver_account
),
rates_now AS (
  SELECT from_currency, min(rate) AS rate
  FROM {fx_rates}
  WHERE partition_date = (SELECT max(partition_date) FROM {fx_rates}
                          WHERE partition_date <= :report_date)
    AND to_currency = :target
  GROUP BY from_currency
),
converted AS (
  SELECT t.transaction_id, t.guarantors, t.txn_type, t.country,
         CAST(t.amount * r.rate AS DECIMAL(38,12)) AS amount
  FROM open_txn t
  JOIN rates_now r ON t.currency = r.from_currency
  WHERE EXISTS (SELECT 1 FROM registry_now g
                WHERE g.receiver_account = t.receiver_name AND g.country = t.country)
),
allocations AS (
  SELECT transaction_id, txn_type, country,
         entry['NAME'] AS guarantor_name,
         CAST(amount AS DOUBLE) * CAST(try_cast(entry['PERCENTAGE'] AS DECIMAL(5,2)) AS DOUBLE) AS amount
  FROM converted
  LATERAL VIEW explode(from_json(guarantors, 'array<map<string,string>>')) e AS entry
),
per_transaction AS (
  SELECT transaction_id, guarantor_name, country,
         sum(CASE WHEN txn_type = 'CLASS_A' THEN amount END) AS class_a_sum,
         avg(CASE WHEN txn_type = 'CLASS_A' THEN amount END) AS class_a_avg,
         sum(CASE WHEN txn_type = 'CLASS_B' THEN amount END) AS class_b_sum,
         avg(CASE WHEN txn_type = 'CLASS_B' THEN amount END) AS class_b_avg,
         sum(CASE WHEN txn_type = 'CLASS_C' THEN amount END) AS class_c_sum,
         avg(CASE WHEN txn_type = 'CLASS_C' THEN amount END) AS class_c_avg,
         sum(CASE WHEN txn_type = 'CLASS_D' THEN amount END) AS class_d_sum,
         avg(CASE WHEN txn_type = 'CLASS_D' THEN amount END) AS class_d_avg
  FROM allocations
  GROUP BY transaction_id, guarantor_name, country
)
SELECT guarantor_name, country, CAST(:report_date AS STRING) AS partition_date,
       sum(coalesce(class_a_sum, 0D)) AS class_a_sum, sum(coalesce(class_a_avg, 0D)) AS class_a_avg,
       sum(coalesce(class_b_sum, 0D)) AS class_b_sum, sum(coalesce(class_b_avg, 0D)) AS class_b_avg,
       sum(coalesce(class_c_sum, 0D)) AS class_c_sum, sum(coalesce(class_c_avg, 0D)) AS class_c_avg,
       sum(coalesce(class_d_sum, 0D)) AS class_d_sum, sum(coalesce(class_d_avg, 0D)) AS class_d_avg
FROM per_transaction
GROUP BY guarantor_name, country
