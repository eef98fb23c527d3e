"""Binary class labels and encodings of account attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

FRAUDSTER = 1
NORMAL = -1
LABELS = (NORMAL, FRAUDSTER)


def encode_label(is_fraudster: Column) -> Column:
    """Return 1 for a fraudster and -1 for a normal user, preserving nulls."""
    return when(is_fraudster, FRAUDSTER).when(~is_fraudster, NORMAL)


def class_name(is_fraudster: Column) -> Column:
    """Return the class display name for reports, preserving nulls."""
    return when(is_fraudster, "Fraudster").when(~is_fraudster, "Normal")


def predicted_label(probability: Column) -> Column:
    """Convert a fraud probability to a label, predicting fraud above 0.5."""
    return encode_label(probability > 0.5)


def passed_identity_check(kyc: Column) -> Column:
    """Return 1 if the KYC status is exactly ``PASSED``, and 0 for any other value or null."""
    return kyc.eqNullSafe("PASSED").cast("int")
