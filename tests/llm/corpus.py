"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi tur pe sha vo den ri gu fa zel né ßo".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "row block owner kept score member key size fingerprint label _text seed count tokens".split()


def random_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Nulls, blank text, non-Latin scripts, a duplicate row, a duplicate ID, a long document and a long word.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, random_text(9004, 70)),
    (None, None),
    (9005, random_text(9005, 60)),
    (9005, random_text(9005, 60)),
    (9005, random_text(9006, 60)),
    (-9007, "ΟΔΥΣΣΕΥΣ İstanbul 漢字かな 🙂 é \x00\x1c it's ½ １２"),
    (9008, random_text(9008, 60_000)),
    (9009, "x" * 3_000),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra dummy columns to expose name collisions with the operators' internal columns."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("clash") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` so that the sort is null-safe."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
