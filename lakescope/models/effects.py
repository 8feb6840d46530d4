"""An additive model over categorical features, fitted with medians for robustness to outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx, zeroifnull

from lakescope.operators.joins import lookup
from lakescope.session import materialize


@dataclass(frozen=True)
class Effect:
    """An additive term per combination of `features`. A group with `prior_rows` rows is shrunk halfway to zero."""

    features: Sequence[str]
    prior_rows: float


def _median(values: Column) -> Column:
    quantiles = percentile_approx(values, [0.499, 0.501], 1000)
    return (quantiles[0] + quantiles[1]) / 2


class AdditiveModel:
    """An intercept plus effects, each fitted to the residuals of the previous terms (Tukey's median polish).

    Effects are stored as lookup tables rather than vectors to support high-cardinality features.
    """

    def __init__(self, train_df: DataFrame, target: Column, effects: Sequence[Effect]):
        self._constant = train_df.agg(_median(target)).first()[0]
        self._tables: list[tuple[Sequence[str], DataFrame]] = []
        for effect in effects if self._constant is not None else ():
            shrinkage_factor = count("*") / (count("*") + effect.prior_rows)
            estimate = (shrinkage_factor * _median(target - col("prediction"))).alias(
                "amount"
            )
            self._tables.append(
                (
                    effect.features,
                    materialize(
                        self.predict(train_df).groupBy(*effect.features).agg(estimate)
                    ),
                )
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Unseen categories contribute zero; an empty training set yields no rows."""
        df = df.withColumn("prediction", lit(self._constant).cast("double"))
        for features, effect_df in self._tables:
            prediction = col("prediction") + zeroifnull("amount")
            df = (
                lookup(df, effect_df, features)
                .withColumn("prediction", prediction)
                .drop("amount")
            )
        return df.filter(lit(self._constant is not None))
