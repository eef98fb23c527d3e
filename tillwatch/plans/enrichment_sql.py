"""DuckDB SQL reference queries for ``plans.enrichment``."""

from tillwatch.plans.shared_sql import ENRICHED_PAYMENTS

ENRICH_PAYMENTS = f"WITH {ENRICHED_PAYMENTS} SELECT * FROM enriched"

STRICT_CURRENCY_LOOKUP = """
SELECT id, currency, is_crypto, exponent, amount * pow(10, -exponent) AS major_amount
FROM payments JOIN currency_details ON ccy = currency
"""

UNKNOWN_CURRENCY_PAYMENTS = """
SELECT id, user_id, currency, amount, created_date
FROM payments WHERE currency NOT IN (SELECT ccy FROM currency_details)
"""

COUNTRY_SHORT_NAMES = """
SELECT p.id,
       (SELECT left(min(name), 15) FROM countries WHERE code = u.country) AS user_country_name,
       (SELECT left(min(name), 15) FROM countries WHERE code3 = p.merchant_country)
           AS merchant_country_name
FROM payments p LEFT JOIN users u ON u.id = p.user_id
"""

LABEL_PAYMENTS_FROM_USERS = """
SELECT p.id, user_id, is_fraudster,
       CASE is_fraudster WHEN true THEN 'Fraudster' WHEN false THEN 'Normal' END AS class_name
FROM payments p LEFT JOIN users u ON u.id = p.user_id
"""
