"""Scoring deals with linear class scores stored as a coefficient table.

A coefficient table has rows ``(MODEL, CLASS, FEATURE, WEIGHT)``. ``FEATURE``
is ``(intercept)``, a numeric column name, or ``<column>=<value>`` for an
indicator. The class score is ``s_c = sum(WEIGHT * x)`` over the model's rows
for class ``c``; probabilities are the softmax of the scores.

The coefficients are model parameters: the scorer reads them once and turns them into column expressions, so
scoring any table is a narrow projection with no join and no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"

CLOSE_MODEL = "close"
STATUS_MODEL = "status"
STATUS_NAMES = ("P_LOST", "P_PENDING", "P_WON")  # classes 0, 1, 2


@dataclass(frozen=True)
class LinearScorer:
    """Per-class intercepts, numeric weights and indicator weights of one model."""

    classes: tuple[int, ...]
    intercepts: Mapping[int, float]
    numeric: Mapping[int, Mapping[str, float]]
    indicators: Mapping[int, Mapping[str, Mapping[str, float]]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, weights: DataFrame, model: str) -> LinearScorer:
        rows = (weights.where(F.col("MODEL") == model)
                .select("CLASS", "FEATURE", "WEIGHT").distinct().collect())
        if not rows:
            raise ValueError(f"no coefficients for model {model!r}")
        classes = tuple(sorted({int(r["CLASS"]) for r in rows}))
        intercepts = {c: 0.0 for c in classes}
        numeric: dict[int, dict[str, float]] = {c: {} for c in classes}
        indicators: dict[int, dict[str, dict[str, float]]] = {c: {} for c in classes}
        for r in rows:
            c, feat, w = int(r["CLASS"]), r["FEATURE"], float(r["WEIGHT"])
            if feat == INTERCEPT:
                intercepts[c] += w
            elif "=" in feat:
                col, value = feat.split("=", 1)
                slot = indicators[c].setdefault(col, {})
                slot[value] = slot.get(value, 0.0) + w
            else:
                numeric[c][feat] = numeric[c].get(feat, 0.0) + w
        return cls(classes, intercepts, numeric, indicators)

    def features(self) -> list[str]:
        """Numeric columns with a non-zero weight in some class."""
        return sorted({f for c in self.classes for f, w in self.numeric[c].items() if w != 0.0})

    def class_score(self, c: int, values: Mapping[str, Column] | None = None,
                    skip: tuple[str, ...] = ()) -> Column:
        """``s_c`` with numeric features read from ``values`` (default: the row's columns).

        Terms with weight 0 are left out, so a null value only matters where it
        is weighted; ``skip`` leaves further numeric features out (for sweeps
        that add them back).
        """
        values = values or {}
        total = F.lit(self.intercepts[c])
        for feat in sorted(self.numeric[c]):
            w = self.numeric[c][feat]
            if w == 0.0 or feat in skip:
                continue
            x = values.get(feat, F.col(feat)).cast("double")
            total = total + F.lit(w) * x
        for col in sorted(self.indicators.get(c, {})):
            table = self.indicators[c][col]
            pairs = [item for value, w in sorted(table.items()) for item in (F.lit(value), F.lit(w))]
            lookup = F.element_at(F.create_map(*pairs), values.get(col, F.col(col)))
            total = total + F.coalesce(lookup, F.lit(0.0))
        return total

    def weight(self, c: int, feature: str) -> float:
        return self.numeric[c].get(feature, 0.0)

    def scores(self, values: Mapping[str, Column] | None = None) -> list[Column]:
        return [self.class_score(c, values) for c in self.classes]


def softmax(scores: list[Column]) -> list[Column]:
    """Probabilities ``exp(s_k - max) / sum(exp(s_j - max))``; any null score gives all nulls."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    exps = [F.exp(s - top) for s in scores]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def argmax_class(probs: list[Column], classes: tuple[int, ...]) -> Column:
    """The class with the largest probability, ties to the lowest; null when any is null."""
    best = None
    for i in reversed(range(len(probs))):
        beats_all = None
        for j in range(len(probs)):
            if j == i:
                continue
            cond = probs[i] > probs[j] if j < i else probs[i] >= probs[j]
            beats_all = cond if beats_all is None else beats_all & cond
        best = (F.when(beats_all, F.lit(classes[i])) if best is None
                else best.when(beats_all, F.lit(classes[i])))
    any_null = None
    for p in probs:
        any_null = p.isNull() if any_null is None else any_null | p.isNull()
    return F.when(any_null, F.lit(None).cast("int")).otherwise(best.otherwise(F.lit(None)).cast("int"))


def close_probability(scorer: LinearScorer, values: Mapping[str, Column] | None = None) -> Column:
    """P(class 1) of a two-class model."""
    probs = softmax(scorer.scores(values))
    return probs[scorer.classes.index(1)]


def score_close(df: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Add ``P_CLOSED``."""
    return df.withColumn("P_CLOSED", close_probability(scorer))


def score_status(df: DataFrame, scorer: LinearScorer, values: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``P_LOST``, ``P_PENDING``, ``P_WON`` and ``PREDICTION`` of a three-class model."""
    probs = softmax(scorer.scores(values))
    named = {name: p for name, p in zip(STATUS_NAMES, probs)}
    df = df.withColumns(named)
    cols = [F.col(n) for n in STATUS_NAMES]
    return df.withColumn("PREDICTION", argmax_class(cols, scorer.classes))
