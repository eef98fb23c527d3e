"""DuckDB SQL batch equivalents of the final output tables in ``plans.streams``."""

from tillwatch.plans.loading_sql import CHECKED_RECORDS
from tillwatch.plans.shared_sql import (
    FLAGGED_PAYMENTS,
    LATEST_SCORES,
    MEAN_PERIOD,
    LATEST_PAYMENTS,
    PAGE_RATES,
    best_action,
)

STREAM_CSV_INGEST = f"""
WITH {CHECKED_RECORDS}
SELECT file_id, table_name, count(*) FILTER (reason IS NULL) AS landed,
       count(*) FILTER (malformed) AS malformed, count(reason) FILTER (NOT malformed) AS invalid
FROM checked GROUP BY file_id, table_name
"""

STREAM_ENRICH_PAYMENTS = f"""
WITH {PAGE_RATES}
SELECT DISTINCT message_no, id, user_id, state,
       CASE WHEN NOT isnan(amount_usd) THEN amount_usd / 100
            ELSE amount * usd_per_unit * pow(10, -exponent) END AS amount_usd,
       (SELECT min(name) FROM countries WHERE upper(code3) = upper(merchant_country))
           AS merchant_country_name,
       is_crypto, user_id IN (SELECT user_id FROM fraudsters) AS is_fraudster
FROM payment_feed f
LEFT JOIN currency_details ON ccy = f.currency
LEFT JOIN page_rates r
    ON r.currency = f.currency AND r.rate_date = date_trunc('month', created_date)
"""

STREAM_USER_STATS = f"""
WITH {LATEST_PAYMENTS}
SELECT user_id, count(*) AS transaction_count,
       min(created_date) AS first_date, max(created_date) AS last_date,
       {MEAN_PERIOD} AS mean_transaction_period,
       coalesce(sum(amount_usd) FILTER (NOT isnan(amount_usd)), 0) / 100 AS total_amount_usd
FROM newest_payments GROUP BY user_id
"""

STREAM_DAILY_CLASS_COUNTS = f"""
WITH {FLAGGED_PAYMENTS}
SELECT created_date::DATE AS payment_day, source, is_fraudster, count(*) AS payment_count,
       coalesce(sum(cents), 0) / 100 AS total_usd
FROM flagged GROUP BY ALL
"""

STREAM_LATEST_ACTIONS = f"""
WITH {LATEST_SCORES} SELECT *, {best_action("score")} AS action FROM latest_scores
"""
