"""Small synthetic test corpora, including the edge cases that every operator must handle."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketcast.workspace import create_small_frame

# Column names that the operators also use internally.
COLLIDING_COLUMNS = (
    "row doc key words n_words count block shard slot bucket spans reason stays n_hit fingerprint "
    "position start queries ids segment _salt"
).split()

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate seeded random words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [". ", ", ", ".\n"]
    words = (f"w{rng.randrange(vocabulary):x}z" for _ in range(n_words))
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_ROWS: Rows = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "One"),
    (904, "ÉCOLE Straße İi no break 😀 \x00\x1c\x85 it's"),
    (905, generate_text(905, 60)),
    (905, generate_text(905, 60)),
    (905, generate_text(906, 70)),
    (None, generate_text(907, 55)),
    (None, None),
    (-7, "again " * 400),
    (2**62, generate_text(908, 30_000)),
]


def make_documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows plus `COLLIDING_COLUMNS`."""
    df = create_small_frame(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.withColumns({name: lit(f"my {name}") for name in COLLIDING_COLUMNS})


def assert_rows_kept(result_df: DataFrame, rows: Rows) -> None:
    """Assert that exactly these `make_documents` rows remain, with other columns unchanged."""
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert to_multiset(result_df) == Counter(
        (*row, *[f"my {name}" for name in COLLIDING_COLUMNS]) for row in rows
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of rows, converting lists to tuples."""
    return Counter(map(_to_hashable, df.collect()))


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
