"""Feature encoding: standardisation, vocabularies, one-hot blocks, design matrices, PCA.

Fitting an encoder aggregates the table once (means and deviations, distinct
categories); the fitted parameters are small and reach the driver, and applying
them is a projection of column expressions on every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """z = (x - mean) / sd with the population deviation; a constant column maps to 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
        aggs += [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]
        row = df.agg(*aggs).first()
        return cls(tuple(columns), tuple(row[f"m{i}"] for i in range(len(columns))),
                   tuple(row[f"s{i}"] for i in range(len(columns))))

    def z(self, column: str) -> Column:
        i = self.columns.index(column)
        mean, sd = self.means[i], self.stds[i]
        x = F.col(column).cast("double")
        if sd is None or sd == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(sd)

    def transform(self, df: DataFrame, suffix: str = "_Z") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": self.z(c) for c in self.columns})

    def z_sql(self, column: str) -> str:
        """The same z-score as Spark SQL text (for a saved ``SQLTransformer`` stage)."""
        i = self.columns.index(column)
        mean, sd = self.means[i], self.stds[i]
        if sd is None or sd == 0.0:
            return f"CASE WHEN `{column}` IS NOT NULL THEN 0.0D END"
        return f"((CAST(`{column}` AS DOUBLE) - ({mean!r}D)) / ({sd!r}D))"


def sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def one_hot_sql(column: str, vocab: Sequence[str]) -> list[str]:
    return [f"CASE WHEN `{column}` = {sql_text(v)} THEN 1.0D ELSE 0.0D END" for v in vocab]


def vocabulary(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values in code-point order (the fitted one-hot vocabulary)."""
    values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()]
    return sorted(values, key=lambda v: v.encode("utf-8"))


def one_hot(column: str, vocab: Sequence[str], dtype: str = "int") -> list[Column]:
    """Indicators, one per vocabulary value; null or unseen values give all zeros."""
    c = F.col(column)
    return [F.when(c == v, F.lit(1)).otherwise(F.lit(0)).cast(dtype) for v in vocab]


def frequency_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Values by descending count (ties by value) with INDEX from 1; 0 is left for unseen values."""
    from .profiling import rank_by_count

    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("COUNT"))
    return rank_by_count(counts, "COUNT", column, "INDEX").select(column, "COUNT", "INDEX")


@dataclass(frozen=True)
class DesignMatrix:
    """Standardised numerics first, then one-hot blocks per categorical column."""

    scaler: Standardizer
    categorical: tuple[tuple[str, tuple[str, ...]], ...]

    @classmethod
    def fit(cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DesignMatrix:
        return cls(Standardizer.fit(df, numeric), tuple((c, tuple(vocabulary(df, c))) for c in categorical))

    def names(self) -> list[str]:
        return [*self.scaler.columns, *[f"{c}_{v}" for c, vocab in self.categorical for v in vocab]]

    def features(self) -> Column:
        parts = [self.scaler.z(c) for c in self.scaler.columns]
        for c, vocab in self.categorical:
            parts += one_hot(c, vocab, "double")
        return F.array(*parts)

    def sql_columns(self) -> list[str]:
        """The design columns as Spark SQL expressions, in order."""
        parts = [self.scaler.z_sql(c) for c in self.scaler.columns]
        for c, vocab in self.categorical:
            parts += one_hot_sql(c, vocab)
        return parts


def density(design: DataFrame, features: str = "FEATURES") -> DataFrame:
    """Rows, columns, non-zero entries, density and sparsity of an array-valued design matrix."""
    nonzero = F.size(F.array_remove(features, 0.0))
    agg = design.agg(F.count(F.lit(1)).alias("ROWS"), F.max(F.size(features)).cast("int").alias("COLUMNS"),
                     F.sum(nonzero).cast("bigint").alias("NONZEROS"))
    dens = F.try_divide(F.col("NONZEROS").cast("double"), F.col("ROWS") * F.col("COLUMNS"))
    return agg.select("ROWS", "COLUMNS", "NONZEROS", dens.alias("DENSITY"), (F.lit(1.0) - dens).alias("SPARSITY"))


def top_categories(df: DataFrame, columns: Sequence[str], k: int = 20) -> DataFrame:
    """One-hot columns ``<column>_<value>`` ranked by how many rows have them; the top ``k``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])).alias("_p")
    counts = (df.select(pairs).where(F.col("_p.v").isNotNull())
              .groupBy(F.concat(F.col("_p.c"), F.lit("_"), F.col("_p.v")).alias("NAME"))
              .agg(F.count(F.lit(1)).alias("COUNT")))
    from .profiling import rank_by_count

    return rank_by_count(counts, "COUNT", "NAME").where(F.col("RANK") <= k).select("NAME", "COUNT", "RANK")


def principal_components(design: DataFrame, k: int = 2, features: str = "FEATURES"):
    """Top-k principal components of an array-valued design matrix.

    MLlib's PCA fits on the centred vectors (a distributed Gramian); the
    components (a d x k matrix) and the explained-variance ratios reach the
    driver. Each component is signed so that its largest-magnitude entry is
    positive. Returns (means, components, ratios).
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    width = design.select(F.max(F.size(features))).first()[0]
    means = design.agg(*[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(width)]).first()
    mu = [means[f"m{i}"] for i in range(width)]
    centred = design.select(array_to_vector(F.array(*[F.col(features)[i] - F.lit(m)
                                                      for i, m in enumerate(mu)])).alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="pc").fit(centred)
    comps = np.array(model.pc.toArray(), copy=True)
    for j in range(comps.shape[1]):
        col = comps[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            comps[:, j] = -col
    return mu, comps, list(model.explainedVariance.toArray())


def project(features: str, mu: Sequence[float], component: Sequence[float]) -> Column:
    """Dot product of the centred row with a component."""
    terms = [(F.col(features)[i] - F.lit(float(m))) * F.lit(float(c))
             for i, (m, c) in enumerate(zip(mu, component))]
    return sum(terms[1:], terms[0])
