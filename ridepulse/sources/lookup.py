"""The zone lookup: location id to borough, zone and service zone.

The lookup is delivered as text in which missing values are spelled as
tokens.  The tokens below are the ones a pandas CSV reader treats as
missing by default; a value equal to one of them, exactly, becomes null and
every other value is kept as delivered (case, spaces and accents included).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as missing (the default NA tokens of pandas' CSV reader).
MISSING_TOKENS = (
    "", "N/A", "n/a", "NA", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def null_missing_tokens(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace exact missing-value tokens by null in the given string columns.

    By default every string column is cleaned.  Column order is kept.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(columns)
    tokens = [F.lit(t) for t in MISSING_TOKENS]
    return df.select(
        *[
            F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in targets
            else F.col(c)
            for c in df.columns
        ]
    )


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the zone lookup with missing-value tokens turned into nulls.

    ``fmt`` is ``"parquet"`` or ``"csv"``; by default it follows the file
    extension.  CSV is read entirely as text (so no token is lost to type
    inference), cleaned, then ``LocationID`` is cast to bigint; a bad id
    fails the read under ANSI mode.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            # quotes inside a quoted value are doubled, and such a value may span lines
            .option("escape", '"')
            .option("multiLine", True)
            # keep empty and quoted-empty fields as text so the token rule decides
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .csv(path)
        )
        cleaned = null_missing_tokens(raw)
        return cleaned.select(
            *[
                F.col(c).cast(LOOKUP_SCHEMA[c].dataType).alias(c) if c in LOOKUP_SCHEMA.names else F.col(c)
                for c in cleaned.columns
            ]
        )
    return null_missing_tokens(spark.read.parquet(path))
