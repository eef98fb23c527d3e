"""DuckDB SQL equivalents of the queries in ``plans.pricing``."""

from tillwatch.plans.shared_sql import FLAGGED_PAYMENTS, PAGE_RATES, PRICED_PAYMENTS

_QUOTE_RATES = """
quote_rates AS (
    SELECT rate_date, currency, min(quote_id) AS quote_id,
           arg_min(price, quote_id)::DOUBLE AS usd_per_unit
    FROM (
        SELECT *, json_extract(try_cast(payload AS JSON), '/' || currency || '/USD') AS price
        FROM crypto_quotes
    )
    WHERE json_type(price) IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY ALL
)"""

FX_RATES_FROM_HTML = f"WITH {PAGE_RATES} SELECT * FROM page_rates"

CRYPTO_RATES_FROM_JSON = f"WITH {_QUOTE_RATES} SELECT * FROM quote_rates"

IMPUTE_AMOUNT_USD = f"""
WITH {PRICED_PAYMENTS}
SELECT id, month_start, dollars AS amount_usd,
       CASE WHEN cents IS NOT NULL THEN 'stored'
            WHEN dollars IS NOT NULL THEN 'imputed' ELSE 'missing' END AS origin
FROM priced
"""

IMPUTE_WITH_CRYPTO_FALLBACK = f"""
WITH {PRICED_PAYMENTS}, {_QUOTE_RATES}
SELECT id, p.currency, coalesce(p.usd_per_unit, q.usd_per_unit) AS usd_per_unit,
       CASE WHEN p.usd_per_unit IS NOT NULL THEN 'page'
            WHEN q.usd_per_unit IS NOT NULL THEN 'crypto' ELSE 'none' END AS rate_source,
       amount * coalesce(p.usd_per_unit, q.usd_per_unit) * pow(10, -exponent) AS amount_usd
FROM priced p LEFT JOIN quote_rates q ON q.currency = p.currency AND q.rate_date = p.month_start
WHERE cents IS NULL
"""

FIXED_DATE_PRICING = f"""
WITH {FLAGGED_PAYMENTS}, {PAGE_RATES}
SELECT id, usd_per_unit, amount * usd_per_unit * pow(10, -exponent) AS fixed_usd,
       cents / 100 AS stored_usd
FROM flagged f
LEFT JOIN currency_details ON ccy = f.currency
LEFT JOIN page_rates r ON r.currency = f.currency AND r.rate_date = DATE '2016-01-01'
"""

IMPUTATION_COVERAGE = f"""
WITH {PRICED_PAYMENTS}
SELECT month_start, currency, count(*) AS payment_count,
       count(*) FILTER (cents IS NULL) AS missing,
       count(*) FILTER (cents IS NULL AND usd_per_unit IS NULL) AS no_rate,
       count(usd_per_unit) FILTER (cents IS NULL AND exponent IS NULL) AS no_exponent,
       count(dollars) FILTER (cents IS NULL) AS imputed,
       coalesce(sum(dollars) FILTER (cents IS NULL), 0) AS imputed_usd
FROM priced GROUP BY ALL
"""
