"""Predict the size served from a record's project, title and hits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.projects import extract_language, extract_site
from pagetide.functions.titles import extract_file_extension
from pagetide.operators.joins import LookupTable
from pagetide.schema import PAGE_KEY
from pagetide.workspace import materialize

# Ordered from general to specific: each effect is fitted to the residuals of the previous ones.
EFFECT_COLUMNS = ("file_type", "site", "language", "project_code")
# Pseudo-count of zero-effect pages added to each average, which shrinks rare keys toward zero.
PRIOR_PAGES = 2
# Titles whose length is a multiple of this are held out from training for evaluation.
HOLD_OUT_LENGTH = 5
MAX_FILE_TYPE_LENGTH = 4
# Predictions are clamped between one byte and roughly the largest 64-bit size.
LOG_SIZE_RANGE = (0.0, 43.0)


@dataclass(frozen=True)
class SizeModel:
    """ln(size) = intercept + slope * ln(hits) + an effect for each of `EFFECT_COLUMNS`.

    An unseen project has no project-level effect, so it falls back to its site and language effects.
    """

    intercept: float
    slope: float
    effects: tuple[LookupTable, ...]

    @classmethod
    def fit(cls, training_df: DataFrame) -> SizeModel | None:
        """Fit in one pass over records with positive hits and sizes. Return None for empty input."""
        aggregated_df = materialize(_aggregate_training_examples(training_df))
        x = F.col("log_hits")
        y = F.col("log_size")
        weight = F.col("pages")
        moments = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
        sums = aggregated_df.agg(
            *(F.sum(weight * m).alias(name) for name, m in moments.items())
        ).first()
        if sums.n is None:
            return None

        # Adding 1 regularizes the slope toward 1 (size proportional to hits) when hits barely vary.
        covariation = sums.xy - sums.x * sums.y / sums.n
        variation = sums.xx - sums.x**2 / sums.n
        slope = (covariation + 1) / (variation + 1)
        intercept = (sums.y - slope * sums.x) / sums.n

        residual = y - slope * x - intercept
        effects = []
        for key in EFFECT_COLUMNS:
            effect = F.sum(weight * residual) / (F.sum(weight) + PRIOR_PAGES)
            effects.append(
                LookupTable.of(
                    aggregated_df.groupBy(key).agg(effect.alias(f"{key}_effect")), [key]
                )
            )
            aggregated_df = effects[-1].attach(aggregated_df)
            residual -= F.col(f"{key}_effect")
        return cls(intercept, slope, tuple(effects))

    def predict(self, records_df: DataFrame) -> DataFrame:
        """Add `predicted_size` to records with positive hits."""
        features_df = _with_effect_keys(records_df)
        log_size = self.intercept + self.slope * F.ln("page_hits")
        for key, effect_lookup in zip(EFFECT_COLUMNS, self.effects):
            features_df = effect_lookup.attach(features_df, "left")
            log_size += F.zeroifnull(f"{key}_effect")
        predicted_size = F.exp(_clamp(log_size, *LOG_SIZE_RANGE))
        return features_df.select(
            *records_df.columns, predicted_size.alias("predicted_size")
        )


def predict_page_size(records_df: DataFrame) -> DataFrame:
    """Predict sizes for records with a null or non-positive size, and for held-out titles.

    Only records with a project, a title and positive hits are used.
    """
    valid_df = records_df.dropna(subset=list(PAGE_KEY)).filter(F.col("page_hits") > 0)
    is_held_out = F.length("page_title") % HOLD_OUT_LENGTH == 0
    is_training = (F.zeroifnull("page_size") > 0) & ~is_held_out
    model = SizeModel.fit(valid_df.filter(is_training))
    if model is None:
        return valid_df.limit(0).withColumn(
            "predicted_size", F.lit(None).cast("double")
        )
    return model.predict(valid_df.filter(~is_training))


def _aggregate_training_examples(training_df: DataFrame) -> DataFrame:
    """Average records with the same effect keys, hit bucket and size bucket into one example.

    Each example is weighted by its approximate distinct page count (`pages`) rather than its row
    count, so that many duplicates of one outlier cannot bias the model.
    """
    log_hits = F.ln("page_hits")
    log_size = F.ln("page_size")
    return (
        _with_effect_keys(training_df)
        .withColumns({"hit_band": F.floor(log_hits), "size_band": F.floor(log_size)})
        .groupBy(*EFFECT_COLUMNS, "hit_band", "size_band")
        .agg(
            F.avg(log_hits).alias("log_hits"),
            F.avg(log_size).alias("log_size"),
            F.approx_count_distinct("page_title", rsd=0.1).alias("pages"),
        )
    )


def _with_effect_keys(records_df: DataFrame) -> DataFrame:
    project_code = F.col("project_code")
    extension = extract_file_extension(F.col("page_title"))
    file_type = F.when(F.length(extension) <= MAX_FILE_TYPE_LENGTH, extension)
    return records_df.withColumns(
        {
            "file_type": file_type,
            "site": extract_site(project_code),
            "language": extract_language(project_code),
        }
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
