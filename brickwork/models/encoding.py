"""Feature sets and their encoding: standardised numerics and one-hot categories.

The encoding is fitted on training rows with one aggregate (means, population
standard deviations, distinct levels) and expressed as SQL expressions. The same
expressions serve two uses: the ``features`` array of the design-matrix job, and a
``SQLTransformer`` at the head of every fitted MLlib ``PipelineModel``, so a saved model
carries its own encoding and scores raw prepared rows after reloading.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("property_type", "duration_label", "energy_rating", "construction_age_band")
STRUCTURAL = ("floor_area", "num_rooms", "is_new_build", "year", "quarter")
DEMOGRAPHIC = (
    "population_density", "population_growth_pct", "median_age", "household_count",
    "net_migration_total", "housing_pressure_index",
)
MACRO = ("base_rate_pct", "cpi_yoy_pct", "median_household_income", "unemployment_rate", "mortgage_approvals", "net_additions")

# Nested feature sets: structural, plus demographic, plus macroeconomic.
FEATURE_SETS = {
    "A": (CATEGORICAL, STRUCTURAL),
    "B": (CATEGORICAL, STRUCTURAL + DEMOGRAPHIC),
    "C": (CATEGORICAL, STRUCTURAL + DEMOGRAPHIC + MACRO),
}
TARGET = "log_price"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return f"CAST('{value!r}' AS DOUBLE)"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Encoding:
    """Fitted encoding of one feature set."""

    feature_set: str
    numeric: list[tuple[str, float | None, float]] = field(default_factory=list)
    categorical: list[tuple[str, list[str | None]]] = field(default_factory=list)
    # Encode a missing number as 0, the training mean, instead of null.
    fill_missing: bool = False

    @property
    def names(self) -> list[str]:
        out = [f"num__{c}" for c, _, _ in self.numeric]
        for c, levels in self.categorical:
            out += [f"cat__{c}_{'nan' if lv is None else lv}" for lv in levels]
        return out

    @property
    def inputs(self) -> list[str]:
        return [c for c, _, _ in self.numeric] + [c for c, _ in self.categorical]

    def expressions(self) -> list[str]:
        """One SQL expression per encoded feature, in ``names`` order."""
        out = []
        for c, mean, scale in self.numeric:
            value = "CAST(NULL AS DOUBLE)" if mean is None else f"(CAST({_quote(c)} AS DOUBLE) - {_sql_double(mean)}) / {_sql_double(scale)}"
            out.append(f"COALESCE({value}, 0.0D)" if self.fill_missing else value)
        for c, levels in self.categorical:
            for lv in levels:
                cond = f"{_quote(c)} IS NULL" if lv is None else f"{_quote(c)} = {_sql_string(lv)}"
                out.append(f"CASE WHEN {cond} THEN 1.0D ELSE 0.0D END")
        return out

    def feature_array(self) -> Column:
        return F.array(*[F.expr(e) for e in self.expressions()])

    def transformer(self) -> SQLTransformer:
        cols = ", ".join(f"{e} AS __f{i}" for i, e in enumerate(self.expressions()))
        return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")

    def assembler(self, output: str = "features") -> VectorAssembler:
        return VectorAssembler(
            inputCols=[f"__f{i}" for i in range(len(self.names))], outputCol=output, handleInvalid="skip"
        )

    def unseen_levels(self, row_levels: dict[str, str | None]) -> list[str]:
        out = []
        for c, levels in self.categorical:
            v = row_levels.get(c)
            if v not in levels:
                out.append(f"cat__{c}_{'nan' if v is None else v}")
        return sorted(out)

    def to_json(self) -> str:
        return json.dumps({"feature_set": self.feature_set, "numeric": self.numeric, "categorical": self.categorical, "fill_missing": self.fill_missing})

    @staticmethod
    def from_json(text: str) -> Encoding:
        d = json.loads(text)
        return Encoding(
            d["feature_set"],
            [tuple(x) for x in d["numeric"]],
            [(c, list(levels)) for c, levels in d["categorical"]],
            d["fill_missing"],
        )


def feature_columns(df: DataFrame, feature_set: str) -> tuple[list[str], list[str]]:
    """Categorical and numeric inputs of a feature set that exist in ``df`` (absent ones are skipped)."""
    cats, nums = FEATURE_SETS[feature_set]
    return [c for c in cats if c in df.columns], [c for c in nums if c in df.columns]


def fit_encoding(train: DataFrame, feature_set: str) -> Encoding:
    """Training means and population standard deviations, and levels seen in training (null last)."""
    cats, nums = feature_columns(train, feature_set)
    aggs = []
    for c in nums:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    for c in cats:
        aggs += [F.array_sort(F.collect_set(c)).alias(f"l_{c}"), F.max(F.col(c).isNull()).alias(f"n_{c}")]
    row = train.agg(*aggs).first()
    numeric = []
    for c in nums:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        numeric.append((c, mean, sd if sd else 1.0))
    categorical = []
    for c in cats:
        levels: list[str | None] = sorted(row[f"l_{c}"] or [])
        if row[f"n_{c}"]:
            levels.append(None)
        categorical.append((c, levels))
    return Encoding(feature_set, numeric, categorical)
