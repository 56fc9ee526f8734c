"""Predict which of a day's pages will be requested again the next day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.hours import to_epoch_day, hour_of_day
from pagetide.schema import PAGE_KEY
from pagetide.workspace import materialize

FEATURES = ("hours_today", "hours_per_day", "active_day_share", "hours_per_recent_day")
# Window for `hours_per_recent_day`, including the current day. The other averages use all history.
RECENT_DAYS = 7
# Sample weight of yesterday's examples. Weights decay with age, but never below 1.
FULL_WEIGHT = 100
# Examples whose features are equal when rounded to this precision merge into one weighted example.
FEATURE_DECIMALS = 2


def predict_page_return(feed: DataFrame) -> DataFrame:
    """Predict the `probability` that each page from the second-to-last day is requested on the last.

    `seen_again` is the observed outcome and is not used in the prediction. The model is a logistic
    regression on how regularly a page was requested, trained on all earlier days.
    """
    day = F.col("day")
    records_df = feed.dropna(subset=["log_hour"]).withColumn(
        "day", to_epoch_day(F.col("log_hour"))
    )
    first_day, last_day = records_df.agg(F.min(day), F.max(day)).first()
    scoring_day = (last_day or 0) - 1

    features_df = materialize(
        _build_page_day_features(records_df, first_day or 0).filter(day <= scoring_day)
    )
    training_df = features_df.filter(day < scoring_day).withColumn(
        "weight", F.ceil(FULL_WEIGHT / (scoring_day - day))
    )
    probability = _fit_return_probability(training_df)
    return features_df.filter(day == scoring_day).select(
        *PAGE_KEY, "seen_again", probability.alias("probability")
    )


def _build_page_day_features(records_df: DataFrame, first_day: int) -> DataFrame:
    """Compute `FEATURES` and the next-day `seen_again` label for each page and day with traffic."""
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day(F.col("log_hour")))
    history_window = Window.partitionBy(*PAGE_KEY).orderBy("day")
    recent_window = history_window.rangeBetween(1 - RECENT_DAYS, 0)
    days_observed = F.col("day") - first_day + 1
    recent_days = F.least(days_observed, F.lit(RECENT_DAYS))
    return (
        records_df.groupBy(*PAGE_KEY, "day")
        .agg(F.bit_count(F.bit_or(hour_bit)).alias("hours"))
        .select(
            *PAGE_KEY,
            "day",
            F.ln("hours").alias("hours_today"),
            F.sqrt(F.sum("hours").over(history_window) / days_observed).alias(
                "hours_per_day"
            ),
            F.ln(F.count("*").over(history_window) / days_observed).alias(
                "active_day_share"
            ),
            F.sqrt(F.sum("hours").over(recent_window) / recent_days).alias(
                "hours_per_recent_day"
            ),
            F.lead("day")
            .over(history_window)
            .eqNullSafe(F.col("day") + 1)
            .alias("seen_again"),
        )
    )


def _fit_return_probability(training_df: DataFrame) -> Column:
    """Fit the model and return the probability of `seen_again` as an expression over `FEATURES`."""
    features = F.array(*(F.round(name, FEATURE_DECIMALS) for name in FEATURES))
    aggregated_df = materialize(
        training_df.groupBy(
            features.alias("features"), F.col("seen_again").cast("int").alias("label")
        )
        .agg((F.sum("weight") / FULL_WEIGHT).alias("weight"))
        .withColumn("features", array_to_vector("features"))
    )
    total_weight, positive_weight = aggregated_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    if not positive_weight or positive_weight == total_weight:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit(((positive_weight or 0) + 1) / ((total_weight or 0) + 2))

    model = LogisticRegression(weightCol="weight", regParam=1 / total_weight).fit(
        aggregated_df
    )
    terms = (
        float(coefficient) * F.col(name)
        for coefficient, name in zip(model.coefficients, FEATURES)
    )
    log_odds = sum(terms, start=F.lit(model.intercept))
    return 1 / (1 + F.exp(-log_odds))
