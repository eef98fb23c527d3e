"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from tillwatch.plans.shared_sql import ENRICHED_PAYMENTS, KNOWN_USERS

NULL_COUNTS = f"""
WITH {ENRICHED_PAYMENTS}
SELECT column_name, row_count - filled AS null_count, row_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM enriched)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
"""

UNMATCHED_REFERENCES = """
SELECT link, value, count(*) AS row_count
FROM (
    SELECT 'payments.user_id' AS link, user_id AS value
    FROM payments ANTI JOIN users u ON u.id = user_id
    UNION ALL
    SELECT 'fraudsters.user_id', user_id FROM fraudsters ANTI JOIN users ON id = user_id
    UNION ALL
    SELECT 'payments.currency', currency FROM payments ANTI JOIN currency_details ON ccy = currency
    UNION ALL
    SELECT 'users.country', country FROM users ANTI JOIN countries ON code = country
    UNION ALL
    SELECT 'payments.merchant_country', merchant_country
    FROM payments ANTI JOIN countries ON upper(code3) = upper(merchant_country)
)
WHERE value IS NOT NULL GROUP BY ALL
"""

LABEL_SOURCE_CONFLICTS = """
SELECT *, (SELECT count(*) FROM payments p WHERE p.user_id = c.user_id) AS payment_count
FROM (
    SELECT id AS user_id, 'listed_only' AS conflict_kind
    FROM users WHERE NOT is_fraudster AND id IN (SELECT user_id FROM fraudsters)
    UNION ALL
    SELECT id, 'labelled_only'
    FROM users WHERE is_fraudster AND id NOT IN (SELECT user_id FROM fraudsters)
    UNION ALL
    SELECT user_id, 'unknown_user' FROM fraudsters WHERE user_id NOT IN (SELECT id FROM users)
) c
"""

CLASS_BALANCE = f"""
WITH {KNOWN_USERS}
SELECT count(*) FILTER (NOT is_fraudster) AS negatives,
       count(*) FILTER (is_fraudster) AS positives,
       (SELECT count(DISTINCT user_id) FROM payments ANTI JOIN known_users USING (user_id))
           AS unlabelled,
       negatives / nullif(positives, 0) AS ratio
FROM known_users
"""

LABEL_LEAKAGE = """
WITH classes AS (
    SELECT column_name, value,
           count(*) FILTER (is_fraudster) AS fraud, count(*) FILTER (NOT is_fraudster) AS normal
    FROM (
        SELECT is_fraudster, COLUMNS(* EXCLUDE (id, created_date, is_fraudster))::VARCHAR FROM users
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_fraudster)))
    GROUP BY ALL
)
SELECT column_name, count(fraud) AS distinct_values,
       sum(greatest(fraud, normal)) / sum(fraud + normal) AS purity,
       greatest(sum(fraud), sum(normal)) / sum(fraud + normal) AS baseline,
       coalesce(purity = 1 AND baseline < 1, false) AS leaks
FROM (DESCRIBE SELECT * EXCLUDE (id, created_date, is_fraudster) FROM users)
LEFT JOIN classes USING (column_name) GROUP BY column_name
"""
