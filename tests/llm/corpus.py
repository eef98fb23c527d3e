"""Small test corpora. All words, languages and sources are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.runtime.frames import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "re", "si", "po"),
    "bb": ("sch", "ür", "gen", "eit", "zwo", "ach", "dr", "ung"),
    "cc": ("да", "но", "вет", "ри", "ло", "ска", "мы", "ж"),
    "unknown": ("αλ", "φα", "βη", "τα", "γο", "με", "ξυ", "ω"),
}

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "score size words length piece start offset shard slot rate target weight copies fingerprint "
    "component_id kept spans group label count node verdict sequence_id _row _key _part _source"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", ",", ".", ".\n"]) for word in words
    )


# Covers nulls in every column; blank, letterless and very long texts; ties; duplicate rows and ids.
EDGE_CASE_ROWS = [
    (9001, None, "aa", "web"),
    (9002, "", "aa", "web"),
    (9003, " \t\r\n\x0b\x0c ", None, None),
    (9004, "12 ... 34 \N{GRINNING FACE}", "bb", None),
    (9005, "One", None, "web"),
    (9006, "ÀB Cd\x00e\u00a0f\u2003g \x1f İ", "aa", ""),
    (9007, generate_text(1), "aa", "web"),
    (9007, generate_text(1), "aa", "web"),
    (9008, generate_text(1), "aa", "books"),
    (9008, generate_text(2, lang="bb"), "bb", "books"),
    (None, generate_text(3), "aa", "web"),
    (-5, generate_text(4, 70_000), "aa", "\N{GRINNING FACE}"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    df = create_local_dataframe(spark, rows, SCHEMA).coalesce(2)
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def make_document_rows(
    texts: Iterable[str | None], lang: str = "aa", source: str = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
