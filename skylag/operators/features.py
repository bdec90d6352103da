"""Feature engineering: category vocabularies, indices, indicators,
assembling and scaling.

The fitted chain is built from stock ``pyspark.ml`` stages (one multi-column
``StringIndexer``, a ``VectorAssembler`` and a ``StandardScaler``) so that a
saved model loads with plain ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.spec import DEFAULT_SPEC, FlightSpec

RAW_FEATURES = "rawFeatures"
FEATURES = "features"


def category_values(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Stack category columns into ``(column, value)`` rows, nulls included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def vocabulary(clean: DataFrame, spec: FlightSpec = DEFAULT_SPEC,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Frequency ranks of each category value: ``(column, value, n, index)``.

    Values are ranked by count, highest first, ties by value in ascending
    code-point order; the index is the 0-based rank.  Nulls get no index
    (they map to the vocabulary size later, like unseen values).  Counting is
    a partial aggregation; only the distinct values (codes, a few thousand)
    are ranked.
    """
    cols = columns or spec.categories
    counts = (category_values(clean, cols).where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def string_indexer(spec: FlightSpec = DEFAULT_SPEC, columns: tuple[str, ...] | None = None) -> StringIndexer:
    """One indexer for all category columns: frequency ranks, ties in
    alphabetical order, null and unseen values mapped to the vocabulary size."""
    cols = list(columns or spec.categories)
    return StringIndexer(inputCols=cols, outputCols=[spec.encoded(c) for c in cols],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def one_hot_encoder(spec: FlightSpec = DEFAULT_SPEC, columns: tuple[str, ...] | None = None) -> OneHotEncoder:
    """Indicator vectors of the category indices, ``<col>Vec``.

    With the indexer's extra bucket for null and unseen values as the dropped
    last category, a value of index i < k gives a k-vector with a single 1 at
    i, and null or unseen values give all zeros.
    """
    cols = list(columns or spec.categories)
    return OneHotEncoder(inputCols=[spec.encoded(c) for c in cols], outputCols=[c + "Vec" for c in cols],
                         dropLast=True, handleInvalid="error")


def assembler(features: list[str] | tuple[str, ...], handle_invalid: str = "error") -> VectorAssembler:
    """Pack features into ``rawFeatures``.  By default a null feature fails the
    job; ``handle_invalid="skip"`` drops such rows instead."""
    return VectorAssembler(inputCols=list(features), outputCol=RAW_FEATURES, handleInvalid=handle_invalid)


def scaler() -> StandardScaler:
    """Divide each feature by its sample standard deviation, without centring;
    a constant feature becomes 0."""
    return StandardScaler(inputCol=RAW_FEATURES, outputCol=FEATURES, withStd=True, withMean=False)


def feature_stages(spec: FlightSpec = DEFAULT_SPEC, features: tuple[str, ...] | None = None,
                   handle_invalid: str = "error", one_hot: bool = False) -> list:
    """Indexer, optional one-hot encoder, assembler and scaler, in order."""
    stages = [string_indexer(spec)]
    feats = list(features or spec.features)
    if one_hot:
        stages.append(one_hot_encoder(spec))
    stages += [assembler(feats, handle_invalid), scaler()]
    return stages


def features_array(column: str = RAW_FEATURES, alias: str | None = None):
    """An ML vector column as ``ARRAY<DOUBLE>``."""
    return vector_to_array(F.col(column)).alias(alias or column)
