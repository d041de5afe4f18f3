"""Expected-result SQL (DuckDB dialect) for the delivery-log reports in
:mod:`eventlab.operators.audits`, over the ``shard_deliveries`` table."""

LATE_DELIVERY_REPORT_SQL = """
WITH log AS (SELECT DISTINCT * FROM shard_deliveries)
SELECT delivery_id, shard, landed_at,
       (epoch_us(landed_at) - epoch_us(produced_at)) / 1e6 AS lag_seconds,
       (epoch_us(landed_at) - epoch_us(produced_at)) / 1e6 > 86400 AS is_late
FROM log
"""

LATEST_DELIVERY_PER_SHARD_SQL = """
WITH log AS (SELECT DISTINCT * FROM shard_deliveries)
SELECT shard,
       arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id,
       max(landed_at) AS landed_at,
       CAST(count(*) AS BIGINT) AS n_deliveries
FROM log GROUP BY shard
"""
