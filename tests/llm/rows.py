"""Helpers for building small corpus DataFrames in tests. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row range run content place size score ids count rank copies target epoch ticket found node
    component fingerprint texts words carried part segments block label draw weight repeat bucket
    n_words n_features runs collapsed places features toxic""".split()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    seed: int, num_words: int, syllables: str = "the an ing er ou st ly"
) -> str:
    """Generate reproducible random words from the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )
