"""Model input preparation: numeric features pass through, and string features are used natively or target-encoded.

Leaf-wise trees split a categorical feature on sets of its values, which needs one bin per value in every histogram and
stores the values in the model. Symmetric trees only compare numbers, so they use an ordered target encoding of demand,
joined from lookup tables of any size. Leaf-wise trees fall back to that encoding for high-cardinality features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import aggregate, double, quoted
from demandcast.operators.ordered import (
    DEFAULT_PERMUTATION,
    label_without,
    ordered_column_name,
    with_ordered_means,
)
from demandcast.scale.lookup import Lookup, join_lookups

MAX_SET_VALUES_SETTING = "spark.demandcast.maxSetValues"
_MAX_SET_VALUES = 2**16


@dataclass(frozen=True)
class ModelInputs:
    """The ``features`` of one model per ``held_out`` fold, with lookup tables for the target-``encoded`` ones.

    ``folder`` stores the encoding of every category value, computed for each model from its own training rows.
    """

    spark: SparkSession
    folder: str
    features: Sequence[str]
    encoded: Sequence[str]
    held_out: Sequence[int | None]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        folder: str,
        features: Sequence[str],
        held_out: Sequence[int | None],
        *,
        by_sets: bool,
    ) -> tuple[ModelInputs, dict[str, list[str]]]:
        """Write the encoding tables, and return the inputs with the sorted values of each unencoded categorical."""
        categories = [
            name
            for name, dtype in train_df.dtypes
            if name in features and dtype == "string"
        ]
        category_values = (
            _collect_low_cardinality_values(train_df, categories)
            if by_sets and categories
            else {}
        )
        encoded = [name for name in categories if name not in category_values]
        inputs = cls(
            train_df.sparkSession, folder, list(features), encoded, list(held_out)
        )
        if encoded:
            labels = dict(zip(inputs._encodings, map(label_without, held_out)))
            mean_exprs = {
                name: DEFAULT_PERMUTATION.mean(f"coalesce(sum({y}), 0)", f"count({y})")
                for name, y in labels.items()
            }
            _write_encoding_tables(
                aggregate(
                    _unpivot_categories(train_df, encoded),
                    ["category", "value"],
                    **mean_exprs,
                ),
                folder,
            )
        return inputs, category_values

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, metadata: Mapping[str, Any]
    ) -> ModelInputs:
        return cls(spark, folder, **metadata)

    @property
    def notes(self) -> dict[str, Any]:
        return {
            "features": self.features,
            "encoded": self.encoded,
            "held_out": self.held_out,
        }

    def copy_tables(self, folder: str) -> None:
        if self.encoded:
            _write_encoding_tables(self._read(self.folder, "category string"), folder)

    def columns(self, held_out: int | None) -> dict[str, str]:
        """Map each feature to its input column for the model that holds out the given fold."""
        return {
            name: ordered_column_name(name, held_out) if name in self.encoded else name
            for name in self.features
        }

    def for_scoring(self, df: DataFrame) -> DataFrame:
        """Join the target encodings for all models at once. Unseen values fall back to the prior."""
        lookups = []
        for name in self.encoded:
            columns = [ordered_column_name(name, fold) for fold in self.held_out]
            lookup_df = self._read(f"{self.folder}/category={name}").toDF(
                name, *(f"_{column}" for column in columns)
            )
            encoding_exprs = {
                column: f"coalesce({quoted(f'_{column}')}, {double(DEFAULT_PERMUTATION.prior)})"
                for column in columns
            }
            lookups.append(Lookup(name, lookup_df, encoding_exprs))
        return join_lookups(df, *lookups)

    def in_shuffled_order(self, train_df: DataFrame) -> DataFrame:
        """Add the encoding columns to training rows, using only the preceding rows in the random permutation."""
        return with_ordered_means(train_df, self.encoded, self.held_out)

    @property
    def _encodings(self) -> list[str]:
        return [
            "encoding" if fold is None else f"encoding_without_{fold}"
            for fold in self.held_out
        ]

    def _read(self, folder: str, *extra_fields: str) -> DataFrame:
        fields = [
            "value string",
            *(f"{name} double" for name in self._encodings),
            *extra_fields,
        ]
        return self.spark.read.schema(", ".join(fields)).parquet(folder)


def _unpivot_categories(train_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    return train_df.unpivot(
        ["fold", "demand"], list(map(quoted, categories)), "category", "value"
    )


def _collect_low_cardinality_values(
    train_df: DataFrame, categories: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the distinct values of as many columns as fit within the shared limit, lowest cardinality first."""
    limit = int(
        train_df.sparkSession.conf.get(MAX_SET_VALUES_SETTING, str(_MAX_SET_VALUES))
    )
    distinct_df = (
        _unpivot_categories(train_df, categories).select("category", "value").distinct()
    )
    cardinalities = sorted(
        (count, name)
        for name, count in distinct_df.groupBy("category").count().collect()
    )
    selected = {
        name
        for (_, name), total in zip(
            cardinalities, accumulate(count for count, _ in cardinalities)
        )
        if total <= limit
    }
    value_rows = sorted(
        distinct_df.filter(distinct_df.category.isin(selected)).collect()
    )
    return {
        name: [value for category, value in value_rows if category == name]
        for name in categories
        if name in selected
    }


def _write_encoding_tables(encodings_df: DataFrame, folder: str) -> None:
    """Write the encodings partitioned by category, so that Spark can tell which are small enough to broadcast."""
    encodings_df.write.partitionBy("category").parquet(folder, mode="append")
