"""Detect sales rows that are anomalous for their retailer.

Each row is described by a few features. Its anomaly score is its distance from the feature medians
of its retailer and grain, measured in robust standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
)

from tillwatch.functions.amounts import safe_divide
from tillwatch.models.prices import with_list_value
from tillwatch.models.quantiles import compute_binned_quantiles
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import with_running_total

RETAILER_KEYS = ["market", "retailer_id"]
PEER_GROUP_KEYS = [*RETAILER_KEYS, "data_grain"]

# The columns from which the features are computed.
FEATURE_SOURCE_COLUMNS = (
    "pos_unit_sales_qty",
    "pos_sales_amt",
    "shelf_price_amt",
    "discount",
)

# The interdecile range (middle 80%) of a normal distribution spans this many standard deviations.
_QUANTILES = {"low": 0.1, "middle": 0.5, "high": 0.9}
_INTERDECILE_STDDEVS = 2.563

# Floor the spread so that rounding noise in a near-constant feature does not look extreme.
_MIN_SPREAD = 0.1

# Relative width of a score bucket. Each of a retailer's buckets is ranked by a single task.
_SCORE_BUCKET_WIDTH = 0.0001


def _build_features() -> dict[str, Column]:
    """Build log-scaled features, so that 10x too high and 10x too low score equally."""
    amount = col("pos_sales_amt")
    return {
        "quantity": log("pos_unit_sales_qty"),
        "unit_price": log(safe_divide(amount, col("paid_units"))),
        "amount_against_shelf_price": log(amount) - log("list_value"),
    }


def fit_feature_baselines(df: DataFrame) -> DataFrame:
    """Compute each feature's median and spread per retailer and grain, robust to outliers."""
    features = _build_features()
    unpivoted_df = (
        with_list_value(df)
        .withColumns(features)
        .unpivot(PEER_GROUP_KEYS, list(features), "trait", "value")
    )
    spread = greatest(
        (col("high") - col("low")) / _INTERDECILE_STDDEVS, lit(_MIN_SPREAD)
    )
    return (
        compute_binned_quantiles(
            unpivoted_df,
            [*PEER_GROUP_KEYS, "trait"],
            col("value"),
            _QUANTILES,
            step=0.01,
        )
        .groupBy(*PEER_GROUP_KEYS, "row_count")
        .pivot("trait", list(features))
        .agg(F.max("middle").alias("middle"), F.max(spread).alias("spread"))
    )


def detect_anomalies(
    df: DataFrame, baselines_df: DataFrame, min_score: float
) -> DataFrame:
    """Return rows with ``score >= min_score`` and their top feature as ``oddest_trait``.

    A feature that cannot be computed or has no baseline does not contribute to the score.
    """
    features = _build_features()
    features_df = with_list_value(df).withColumns(features)
    z_scores = [
        f"nvl(abs({name} - {name}_middle) / {name}_spread, 0) AS {name}"
        for name in features
    ]
    score = sqrt(sum(col(name) * col(name) for name in features))
    contributions = [
        struct(col(name).alias("size"), lit(name).alias("trait")) for name in features
    ]
    # Emit the score from a generator so the filter does not inline and recompute it per reference.
    return (
        lookup_join(
            features_df, baselines_df, PEER_GROUP_KEYS, "left", size="row_count"
        )
        .selectExpr(*df.columns, *z_scores)
        .withColumn("score", explode(array(score)))
        .filter(col("score") >= min_score)
        .select(
            *df.columns,
            "score",
            greatest(*contributions)["trait"].alias("oddest_trait"),
        )
    )


def rank_by_score(scored_df: DataFrame) -> DataFrame:
    """Add ``unusual_rank`` within each retailer, starting at 1 for the highest anomaly score."""
    score_bucket = floor(-log1p("score") / _SCORE_BUCKET_WIDTH)
    sort_order = [
        desc("score"),
        *[name for name in scored_df.columns if name not in RETAILER_KEYS],
    ]
    bucketed_df = scored_df.withColumn("_band", score_bucket)
    ranked_df = with_running_total(
        bucketed_df, lit(1), "_odder", RETAILER_KEYS, "_band", sort_order
    )
    return ranked_df.select(
        *scored_df.columns, (col("_odder") + 1).alias("unusual_rank")
    )
