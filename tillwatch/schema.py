"""Table schemas: column types, nullability, length limits and unique keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SPARK_TYPES = {
    "uuid": StringType(),
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column's name, type and constraints.

    Attributes:
        kind: ``uuid`` or the name of a Spark type.
        required: whether the column is non-nullable.
        max_length: maximum string length, in code points.
        lookup_code: whether other tables use this column as a lookup key. Duplicate values
            trigger a warning but do not fail the load.
        ignore_case: whether lookups are case-insensitive (codes are compared in upper case).
    """

    name: str
    kind: str
    required: bool = False
    max_length: int | None = None
    lookup_code: bool = False
    ignore_case: bool = False

    def __post_init__(self) -> None:
        if self.kind not in _SPARK_TYPES:
            raise ValueError(f"Column {self.name} has the unknown type {self.kind}")

    @property
    def spark_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and unique key.

    Attributes:
        key: the unique key column, if any.
        aliases: alternative names for the table in an export.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | None = None
    aliases: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> TableSpec:
        """Build a table spec from a JSON object whose keys match the attribute names."""
        columns = tuple(ColumnSpec(**column) for column in entry["columns"])
        return cls(
            entry["name"], columns, entry.get("key"), tuple(entry.get("aliases", ()))
        )

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.column_names.index(name)]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.spark_type) for c in self.columns])


# ``amount`` is in minor units of ``currency``; ``amount_usd`` is in US cents.
PAYMENTS = TableSpec(
    "payments",
    (
        ColumnSpec("id", "uuid", required=True),
        ColumnSpec("user_id", "uuid", required=True),
        ColumnSpec("currency", "string", required=True, max_length=3),
        ColumnSpec("amount", "bigint", required=True),
        ColumnSpec("state", "string", required=True, max_length=25),
        ColumnSpec("created_date", "timestamp_ntz", required=True),
        ColumnSpec("merchant_category", "string", max_length=100),
        ColumnSpec("merchant_country", "string", max_length=3),
        ColumnSpec("entry_method", "string", required=True, max_length=4),
        ColumnSpec("type", "string", required=True, max_length=20),
        ColumnSpec("source", "string", required=True, max_length=20),
        ColumnSpec("amount_usd", "double"),
    ),
    key="id",
    aliases=("transactions",),
)

# ``is_fraudster`` is the training label.
USERS = TableSpec(
    "users",
    (
        ColumnSpec("id", "uuid", required=True),
        ColumnSpec("has_email", "int", required=True),
        ColumnSpec("phone_country", "string", max_length=300),
        ColumnSpec("is_fraudster", "boolean", required=True),
        ColumnSpec("terms_version", "date"),
        ColumnSpec("created_date", "timestamp_ntz", required=True),
        ColumnSpec("state", "string", required=True, max_length=25),
        ColumnSpec("country", "string", max_length=2),
        ColumnSpec("birth_year", "int"),
        ColumnSpec("kyc", "string", max_length=20),
        ColumnSpec("failed_sign_in_attempts", "int"),
    ),
    key="id",
)

# Known fraudsters. This list is separate from the training label and may differ from it.
FRAUDSTERS = TableSpec(
    "fraudsters", (ColumnSpec("user_id", "uuid", required=True),), key="user_id"
)

# One major currency unit equals 10^exponent minor units.
CURRENCY_DETAILS = TableSpec(
    "currency_details",
    (
        ColumnSpec("ccy", "string", required=True, max_length=10),
        ColumnSpec("exponent", "int"),
        ColumnSpec("is_crypto", "boolean", required=True),
    ),
    key="ccy",
)

COUNTRIES = TableSpec(
    "countries",
    (
        ColumnSpec("code", "string", max_length=2, lookup_code=True),
        ColumnSpec("name", "string", max_length=80),
        ColumnSpec("code3", "string", max_length=3, lookup_code=True, ignore_case=True),
        ColumnSpec("numcode", "int"),
        ColumnSpec("phonecode", "int"),
    ),
)

# Raw HTML of each day's exchange-rate page.
RATE_PAGES = TableSpec(
    "rate_pages",
    (ColumnSpec("rate_date", "date", required=True), ColumnSpec("html", "string")),
    key="rate_date",
)

# Responses from a crypto price service, numbered in fetch order.
CRYPTO_QUOTES = TableSpec(
    "crypto_quotes",
    (
        ColumnSpec("quote_id", "bigint", required=True),
        ColumnSpec("rate_date", "date", required=True),
        ColumnSpec("currency", "string", required=True),
        ColumnSpec("payload", "string"),
    ),
    key="quote_id",
)

# Change feed with the full payment record in each message. A higher ``message_no`` is newer;
# messages may arrive late or more than once.
PAYMENT_FEED = TableSpec(
    "payment_feed",
    (
        ColumnSpec("message_no", "bigint", required=True),
        ColumnSpec("sent_at", "timestamp_ntz", required=True),
        *PAYMENTS.columns,
    ),
)

# Logged predictions from any classifier. May contain duplicate rows.
MODEL_SCORES = TableSpec(
    "model_scores",
    (
        ColumnSpec("score_id", "bigint", required=True),
        ColumnSpec("model_name", "string", required=True),
        ColumnSpec("run_no", "int", required=True),
        ColumnSpec("user_id", "uuid", required=True),
        ColumnSpec("scored_at", "timestamp_ntz", required=True),
        ColumnSpec("score", "double"),
        ColumnSpec("prediction", "int", required=True),
        ColumnSpec("weight", "double"),
    ),
)

# CSV records that were not loaded, with their source location and quarantine reason.
QUARANTINE = TableSpec(
    "quarantine",
    (
        ColumnSpec("table_name", "string", required=True),
        ColumnSpec("file", "string", required=True),
        ColumnSpec("line_no", "bigint", required=True),
        ColumnSpec("line", "string", required=True),
        ColumnSpec("outcome", "string", required=True),
        ColumnSpec("reason", "string", required=True),
    ),
)

# Tables included in a CSV export.
EXPORTED_TABLES = (PAYMENTS, USERS, FRAUDSTERS, CURRENCY_DETAILS, COUNTRIES)

TABLES = {
    table.name: table
    for table in (
        *EXPORTED_TABLES,
        RATE_PAGES,
        CRYPTO_QUOTES,
        PAYMENT_FEED,
        MODEL_SCORES,
    )
}
