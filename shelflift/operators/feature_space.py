"""Impute, standardize and one-hot encode features for distance computations."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    expr,
    from_json,
    lit,
)

from shelflift.operators.joins import broadcast_if_small, lookup_join
from shelflift.session import create_local_dataframe


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, so it is sent to the JVM in one call and parsed once during planning."""
    return from_json(lit(json.dumps(value)), data_type)


@dataclass(frozen=True)
class FeatureSpace:
    """Imputation values, scales and category lists that are fitted once and can be applied to any DataFrame.

    Numeric columns are mean-imputed, then standardized to zero mean and unit population variance. A scale
    of 0 marks a constant or all-null column. Categorical columns are one-hot encoded with null as its own
    category, and values not seen in training encode as all zeros.
    """

    means: dict[str, float]
    scales: dict[str, float]
    categories: dict[str, list[str | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> Self:
        # Imputed values add nothing to the squared deviations but are still included in the row count.
        summary = df.selectExpr(
            *(
                f"""struct(avg({name}) AS mean, min({name}) < max({name}) AS varies,
                var_pop({name}) * try_divide(count({name}), count(*)) AS variance) AS {name}"""
                for name in numeric_cols
            )
        ).first()
        return cls(
            means={name: summary[name].mean or 0.0 for name in numeric_cols},
            scales={
                name: math.sqrt(summary[name].variance) if summary[name].varies else 0.0
                for name in numeric_cols
            },
            categories={name: _category_values(df, name) for name in categorical_cols},
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a sparse feature encoding whose size is independent of category cardinality.

        ``point`` holds the numeric features, which come first. ``ones`` holds the indices of active one-hot features.
        """
        scaled = [
            (
                f"coalesce(({name} - ({self.means[name]!r}D)) / {scale!r}D, 0D)"
                if scale
                else "0D"
            )
            for name, scale in self.scales.items()
        ]
        df = df.withColumns(
            {
                "point": expr(f"array({', '.join(scaled)})"),
                "ones": array().cast("array<int>"),
            }
        )
        offset = len(self.scales)
        for name, values in self.categories.items():
            index_df = create_local_dataframe(
                df.sparkSession,
                list(enumerate(values, offset)),
                "_axis int, _value string",
            )
            df = lookup_join(
                df,
                broadcast_if_small(index_df, len(values)),
                col(name).eqNullSafe(col("_value")),
            )
            active_indices = array_compact(array_append("ones", col("_axis")))
            df = df.withColumn("ones", active_indices).drop("_axis", "_value")
            offset += len(values)
        return df

    def vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Convert the encoded training rows to Spark ML vectors in a ``features`` column."""
        numeric_cols = {name: col("point")[i] for i, name in enumerate(self.scales)}
        category_codes, offset = [], len(numeric_cols)
        for position, (name, values) in enumerate(self.categories.items()):
            # OneHotEncoder reads the cardinality from this metadata, which avoids a pass over the data.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values)}}
            category_codes.append(
                (col("ones")[position] - offset).alias(name, metadata=metadata)
            )
            offset += len(values)
        df = encoded_df.select(
            *(column.alias(name) for name, column in numeric_cols.items()),
            *category_codes,
        )
        one_hot_cols = [f"{name}_indicators" for name in self.categories]
        if one_hot_cols:
            encoder = OneHotEncoder(
                inputCols=list(self.categories),
                outputCols=one_hot_cols,
                handleInvalid="keep",
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(df).select("features")


def _category_values(df: DataFrame, column: str) -> list[str | None]:
    values = (row[0] for row in df.select(column).distinct().collect())
    return sorted(values, key=lambda value: (value is None, value))
