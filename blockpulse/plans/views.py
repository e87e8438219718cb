"""The ledger tables as SQL views, and the flagship total written in SQL.

Teams that prefer SQL can register the decoded feeds as temporary views and
query them with ``spark.sql``; Catalyst plans the SQL exactly like the
DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockpulse.plans import ledger as ledger_plans

TXN_VIEW = "txn_data"
HEAD_VIEW = "block_heads"

# Exact total per block number over the transaction-to-head join; values that
# are not 1 to 38 ASCII digits are left out.  Summing per block first joins one
# row per block instead of one per transaction.
BLOCK_VALUE_TOTAL_SQL = rf"""
WITH block_sums AS (
  SELECT block_hash, SUM(CAST(value AS DECIMAL(38, 0))) AS block_sum
  FROM {TXN_VIEW}
  WHERE value RLIKE r'^[0-9]{{1,38}}\z'
  GROUP BY block_hash
)
SELECT b.number, CAST(SUM(s.block_sum) AS DECIMAL(38, 0)) AS total_value
FROM block_sums AS s
JOIN {HEAD_VIEW} AS b ON s.block_hash = b.hash
GROUP BY b.number
"""


def register_ledger_views(spark: SparkSession, tables_dir: str) -> None:
    """Register the decoded transactions and block heads as temporary views."""
    ledger_plans.txns(spark, tables_dir).createOrReplaceTempView(TXN_VIEW)
    ledger_plans.heads(spark, tables_dir).createOrReplaceTempView(HEAD_VIEW)


def block_value_total_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-number exact totals, expressed in SQL over the registered views."""
    register_ledger_views(spark, tables_dir)
    return spark.sql(BLOCK_VALUE_TOTAL_SQL)
