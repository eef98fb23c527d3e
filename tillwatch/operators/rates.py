"""USD exchange rate tables, parsed from stored rate pages and crypto price responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    from_json,
    get,
    lit,
    map_contains_key,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    try_element_at,
    when,
)

# A rate row on a page has four cells: linked code, name, units per dollar and dollars per unit.
# Capture group 1 is the currency code and group 2 is the dollars per unit.
_HTML_TEXT_PATTERN = r"[^<>\r\n]*"
_RATE_CELL_TAG = '<td class="historicalRateTable-rateHeader">'
_RATE_ROW_PATTERN = (
    rf"<tr><td><a href='{_HTML_TEXT_PATTERN}'>({_HTML_TEXT_PATTERN})</a></td><td>{_HTML_TEXT_PATTERN}</td>"
    rf"{_RATE_CELL_TAG}{_HTML_TEXT_PATTERN}</td>{_RATE_CELL_TAG}([0-9]++\.?[0-9]*+|\.[0-9]++)</td></tr>"
)

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "~"
_END_SENTINEL_KEY = "end"


def rates_from_pages(pages: DataFrame) -> DataFrame:
    """Return ``rate_date, currency, usd_per_unit``, keeping each currency's first row on a page."""
    rate_rows = pages.select(
        "rate_date",
        posexplode(regexp_extract_all("html", lit(_RATE_ROW_PATTERN), 0)).alias(
            "position", "row"
        ),
    )
    rate = regexp_extract("row", _RATE_ROW_PATTERN, 2).cast("double")
    return (
        rate_rows.withColumn("currency", regexp_extract("row", _RATE_ROW_PATTERN, 1))
        .groupBy("rate_date", "currency")
        .agg(min_by(rate, "position").alias("usd_per_unit"))
    )


def rates_from_quotes(quotes: DataFrame) -> DataFrame:
    """Return ``rate_date, currency, quote_id, usd_per_unit`` from each day's first valid quote.

    A quote is valid if ``payload[currency]["USD"]`` is a JSON number. Error messages and truncated
    responses are skipped.
    """
    prices = from_json(
        _get_json_member(_parse_json_members(), col("currency")),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )
    valid_quote_id = when(col("price").rlike("^-?[0-9]"), col("quote_id"))
    return (
        quotes.withColumn("price", _get_json_member(prices, lit("USD")))
        .groupBy("rate_date", "currency")
        .agg(
            F.min(valid_quote_id).alias("quote_id"),
            min_by(col("price").try_cast("double"), valid_quote_id).alias(
                "usd_per_unit"
            ),
        )
        .filter(col("quote_id").isNotNull())
    )


def monthly_rates(pages: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """Return ``month_start, currency, usd_per_unit, rate_source`` for the first of each month.

    A missing rate never falls back to another day. If ``quotes`` are given, they supply the rates
    missing from the pages, with ``rate_source`` "crypto" instead of "page".
    """
    is_first_day = dayofmonth("rate_date") == 1
    rates = rates_from_pages(pages.filter(is_first_day)).withColumn(
        "rate_source", lit("page")
    )
    if quotes is not None:
        fallback = rates_from_quotes(quotes.filter(is_first_day)).select(
            "rate_date", "currency", col("usd_per_unit").alias("crypto_price")
        )
        rates = rates.join(fallback, ["rate_date", "currency"], "full").select(
            "rate_date",
            "currency",
            coalesce("usd_per_unit", "crypto_price").alias("usd_per_unit"),
            coalesce("rate_source", lit("crypto")).alias("rate_source"),
        )
    return rates.withColumnRenamed("rate_date", "month_start")


def rates_for_day(pages: DataFrame, rate_date: date) -> DataFrame:
    """Return ``currency, usd_per_unit`` from the page for the given date."""
    return rates_from_pages(pages.filter(col("rate_date") == rate_date)).drop(
        "rate_date"
    )


def _parse_json_members() -> Column:
    """Parse the payload into a map of JSON strings, or null unless it is exactly one JSON object.

    Unlike a variant, the map tolerates duplicate keys. It cannot distinguish ``"5"`` from ``5``, so
    every key and string value is first prefixed with a marker. Spark stops parsing after the first
    value, so the payload is wrapped in an array ending in an unprefixed sentinel key to force a
    full parse.
    """
    prefixed = regexp_replace("payload", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    wrapped = concat(lit("["), prefixed, lit(f',{{"{_END_SENTINEL_KEY}":0}}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    is_single_object = (size(parsed) == 2) & map_contains_key(
        get(parsed, 1), _END_SENTINEL_KEY
    )
    return when(is_single_object, get(parsed, 0))


def _get_json_member(members: Column, key: Column) -> Column:
    return try_element_at(members, concat(lit(_STRING_MARKER), key))
