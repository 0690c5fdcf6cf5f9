"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key _key line place owner numbers removed version host wrapper draw copy law pattern point label sieve_word
    sieve_bits
""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
WORDS = [a + b for a in _SYLLABLES for b in _SYLLABLES] + [
    a + b + "ñé" for a in _SYLLABLES for b in _SYLLABLES
]


def random_words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def with_conflicting_columns(rows):
    return rows.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, partitions=3, schema="doc_id long, text string"):
    """Create a repartitioned DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        create_df(spark, rows, schema).repartition(partitions)
    )


def create_df(spark, rows, schema):
    """Create a DataFrame via Arrow so that reading it doesn't start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, label int")
