"""Logistic regression for binary outcomes, persisted as plain warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    expr,
    lit,
    log,
    struct,
    zeroifnull,
)

from yardstar.operators.frames import spill_and_aggregate
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.session import map_concurrently
from yardstar.sources.warehouse import TableVersion, Warehouse

# Target encodings are smoothed with this many pseudo-observations, shrinking rare keys toward the base rate.
PRIOR_CASES = 10
REGULARISATION = 0.001


@dataclass(frozen=True)
class RiskModel:
    """Binary classifier for the boolean column `label`.

    Attributes:
        features: numeric SQL expressions keyed by feature name. Nulls are treated as 0.
        track_records: columns to target-encode, such as the customer ID. Each value's historical
            positive rate is used as an additional feature.
    """

    name: str
    label: str
    row_id: str
    features: Mapping[str, str]
    track_records: Sequence[str]

    def fit(self, warehouse: Warehouse, examples_df: DataFrame) -> list[TableVersion]:
        """Fit the model and return its table versions for the caller to publish together."""
        spark = warehouse.spark
        columns = [
            self.row_id,
            *self.track_records,
            f"int({self.label}) AS label",
            f"{self._own_features} AS own",
        ]
        examples_df, (num_examples, num_positives) = spill_and_aggregate(
            examples_df.selectExpr(*columns),
            struct(count("*"), zeroifnull(F.sum("label"))),
        )
        base_rate = (num_positives + 1) / (num_examples + 2)

        def write_label_counts(key: str) -> TableVersion:
            counts_df = examples_df.groupBy(key).agg(
                count("*").alias(f"{key}_cases"), F.sum("label").alias(f"{key}_hits")
            )
            return warehouse.write(self._record_table(key), counts_df)

        count_tables = map_concurrently(spark, write_label_counts, self.track_records)
        intercept = log(lit(base_rate / (1 - base_rate)))
        weights = [0.0] * len(self._feature_names)
        if 0 < num_positives < num_examples:
            enriched_df = self._with_records(
                examples_df, [warehouse.scan(table) for table in count_tables]
            )
            # Leave-one-out encoding: exclude each example's own label to prevent target leakage.
            features = concat(
                "own",
                self._record_features(base_rate, own_cases=1, own_hits=col("label")),
            )
            train_df = enriched_df.select(
                "label", array_to_vector(features).alias("features")
            )
            lr_model = LogisticRegression(regParam=REGULARISATION, tol=1e-5).fit(
                train_df
            )
            intercept = lit(lr_model.intercept)
            weights = lr_model.coefficients.toArray().tolist()
        model_df = spark.range(0, 1, numPartitions=1).select(
            lit(base_rate).alias("base_rate"),
            intercept.alias("intercept"),
            lit(self._feature_names).alias("features"),
            lit(weights).alias("weights"),
        )
        return [warehouse.write(f"models.{self.name}", model_df), *count_tables]

    def score(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Score `df` with the stored model, adding a non-null `probabilidade` column."""
        model = warehouse.read(f"models.{self.name}").first()
        if model.features != self._feature_names:
            raise ValueError(
                f"The stored {self.name} model was trained on other features"
            )
        enriched_df = self._with_records(
            df, [warehouse.read(self._record_table(key)) for key in self.track_records]
        )
        features = concat(
            expr(self._own_features), self._record_features(model.base_rate)
        )
        dot_product_sql = " + ".join(
            f"{weight!r}D * _features[{index}]"
            for index, weight in enumerate(model.weights)
        )
        probability = 1 / (1 + exp(-(expr(dot_product_sql) + model.intercept)))
        return enriched_df.withColumn("_features", features).select(
            *df.columns, probability.alias("probabilidade")
        )

    @property
    def _feature_names(self) -> list[str]:
        return [*self.features, *self.track_records]

    @property
    def _own_features(self) -> str:
        return f"array({', '.join(f'zeroifnull(double({feature}))' for feature in self.features.values())})"

    def _record_table(self, key: str) -> str:
        return f"models.{self.name}_by_{key}"

    def _with_records(
        self, df: DataFrame, label_count_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        lookups = (
            Lookup(counts_df, [key])
            for counts_df, key in zip(label_count_dfs, self.track_records)
        )
        return join_lookups(df, *lookups, spread_by=[self.row_id])

    def _record_features(
        self, base_rate: float, own_cases: int = 0, own_hits: Column | int = 0
    ) -> Column:
        """Return the target encodings: each key's smoothed positive rate minus the base rate."""
        encodings = []
        for key in self.track_records:
            num_examples = col(f"{key}_cases") - own_cases
            num_positives = col(f"{key}_hits") - own_hits
            encodings.append(
                zeroifnull(
                    (num_positives - num_examples * base_rate)
                    / (num_examples + PRIOR_CASES)
                )
            )
        return array(*encodings)
