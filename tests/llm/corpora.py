"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key record bucket place copies count bytes shard slot size cut words pos col identity "
    "fingerprint label score found start length offset piece part draw"
).split()


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ba ke mi no ru sa te li vo ne"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", ""),
    (4, "one", None, "a"),
    (5, "ÉTÉ Two\xa0words \x00 😀 ΟΔΟΣ <|endoftext|>", "fr", "😀"),
    (6, generate_text(6, 60_000), "en", "Ａ"),
    (7, "x" * 20_000, "en", None),
    (None, generate_text(8), "de", "b"),
    (None, generate_text(9), "de", "b"),
    (10, generate_text(10), "de", "b"),
    (10, generate_text(11), "de", None),
    (-(2**63), generate_text(12), "en", "a"),
    (2**63 - 1, generate_text(12).upper(), "en", "a"),
    *[(13, generate_text(13), "en", "a")] * 3,
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a corpus from `(doc_id, text, lang, source)` rows; `lang` and `source` are optional."""
    return make_df(spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a map column with a dotted name."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})
