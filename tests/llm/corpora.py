"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row rest digest node weight bucket count component class_id keep group place size whole part epoch target "
    "kept fingerprint host path rule verdict carried ruling payload first value spans seed leaks block licence "
    "start shard label score lot _salt _place _key _part before"
).split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def make_frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS],
        F.create_map().alias("a.map")
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def words(rng: random.Random, num_words: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=2)) for _ in range(num_words)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        num_removed, num_added = rng.choice(((1, 1), (0, 1), (1, 0)))
        tokens[position : position + num_removed] = words(rng, num_added)
    return " ".join(tokens)


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
