"""DuckDB SQL equivalents of the ``plans.updates`` queries, written as full rebuilds."""

from tillwatch.plans.shared_sql import LATEST_PAYMENTS, build_user_stats_query

_MERGED = f"""{LATEST_PAYMENTS},
merged AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS amount_usd)
    FROM (
        SELECT * FROM payments WHERE id NOT IN (SELECT id FROM payment_feed)
        UNION ALL BY NAME
        SELECT * FROM newest_payments
    )
)"""

MERGE_PAYMENT_FEED = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_USER_STATS = f"""
WITH {_MERGED},
concerned AS (
    SELECT user_id FROM payments WHERE id IN (SELECT id FROM payment_feed)
    UNION
    SELECT user_id FROM newest_payments
)
SELECT * EXCLUDE (priced_count), user_id IN (SELECT user_id FROM concerned) AS refreshed
FROM ({build_user_stats_query("merged", "amount_usd", 100)})
"""
