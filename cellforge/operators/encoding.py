"""Feature encoding: indexers, one-hot vectors, fixed buckets, vector indexing, assembly.

Fitted encoders are ``pyspark.ml`` stages (fitting runs as distributed
aggregates; only labels and category maps reach the driver). Conversions
with nothing to fit (numeric text, maps to sparse vectors, arrays to dense
vectors) are column expressions applied before the stages.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, StringIndexer, \
    VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")

# Left-closed bucket splits of the encode job (bucket i holds split_i <= x < split_i+1).
CLICK_COUNT_SPLITS = [-INF, 0.0, 1.0, 5.0, 10.0, 15.0, 20.0, 30.0, INF]
AGE_SPLITS = [-INF, 0.0, 15.0, 20.0, 25.0, 28.0, 30.0, 32.0, 35.0, 38.0, 40.0, 45.0, 50.0, 60.0, 70.0, INF]
ORDER_COUNT_SPLITS = [-INF, 0.0, 1.0, 3.0, 5.0, 7.0, 9.0, INF]


def frequency_indexer(inputs: list[str], outputs: list[str], handle_invalid: str = "keep") -> StringIndexer:
    """Index values by row count descending, ties by ascending binary string order.

    With ``keep``, null and values unseen in the fit get the index after the
    last label.
    """
    return StringIndexer(inputCols=inputs, outputCols=outputs, stringOrderType="frequencyDesc",
                         handleInvalid=handle_invalid)


def one_hot(inputs: list[str], outputs: list[str]) -> OneHotEncoder:
    """One slot per category, none dropped."""
    return OneHotEncoder(inputCols=inputs, outputCols=outputs, dropLast=False)


def bucketizer(inputs: list[str], outputs: list[str], splits: list[list[float]]) -> Bucketizer:
    """Left-closed buckets; the last bucket includes +inf, null stays null."""
    return Bucketizer(inputCols=inputs, outputCols=outputs, splitsArray=splits)


def forget_category_count(columns: list[str]) -> SQLTransformer:
    """Re-derive index columns without their label metadata.

    A one-hot encoder after this stage sizes each vector from the largest
    index seen in the fit, so an index slot reserved for nulls exists only
    when a null occurred.
    """
    cols = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `{c}__n`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def vector_indexer(inp: str, out: str, max_categories: int) -> VectorIndexer:
    """Slots with at most ``max_categories`` distinct values become category indices
    (0.0 keeps index 0, other values ascending); other slots pass through.

    A value that the fit did not see gets the index after the last category."""
    return VectorIndexer(inputCol=inp, outputCol=out, maxCategories=max_categories, handleInvalid="keep")


def assembler(inputs: list[str], out: str) -> VectorAssembler:
    return VectorAssembler(inputCols=inputs, outputCol=out)


def map_slots(m: str | Column, size: int) -> Column:
    """array<double> of ``size`` slots: slot j holds map[j], 0.0 when absent."""
    mc = F.col(m) if isinstance(m, str) else m
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda j: F.coalesce(mc[j].cast("double"), F.lit(0.0)))


def index_of_columns(df: DataFrame, columns: list[str], outputs: list[str]) -> DataFrame:
    """Fit frequency indexers on ``df`` and apply them to it."""
    return frequency_indexer(columns, outputs).fit(df).transform(df)
