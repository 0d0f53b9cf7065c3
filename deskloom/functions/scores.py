"""Ticket scoring fields, their allowed values, and their display buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions.text import is_one_of

FLAG = "feature_request_flag"
DESCRIPTION = "feature_request_description"
QUALITY = "product_quality_score"
QUALITY_REASON = "product_quality_reason"
SENTIMENT = "sentiment_score"
EXPERIENCE = "client_experience_quality_score"
EXPERIENCE_REASON = "client_experience_quality_reason"
PERCENTILE = "speed_percentile_score"

RESULT_FIELDS = (
    FLAG,
    DESCRIPTION,
    QUALITY,
    QUALITY_REASON,
    SENTIMENT,
    EXPERIENCE,
    EXPERIENCE_REASON,
)

# Allowed values of each score, best first. The string "Null" means "not about a product".
VALID_SCORES = {
    QUALITY: ("High", "Medium", "Low", "Null"),
    SENTIMENT: ("positive", "neutral", "negative"),
    EXPERIENCE: ("High", "Medium", "Low"),
}
# Numeric encoding of each sentiment, used for averaging.
SENTIMENT_VALUES = {"positive": 2, "neutral": 1, "negative": 0}
# Lowercase strings treated as true for the feature-request flag.
TRUTHY_STRINGS = ("true", "1", "yes")
# Lower bounds of the middle and upper buckets for each metric.
SENTIMENT_THRESHOLDS = (0.8, 1.5)
PERCENTILE_THRESHOLDS = (33, 66)
SENTIMENT_GAUGE_THRESHOLDS = (33, 66)
CLOSE_HOURS_THRESHOLDS = (2, 4)


def is_flagged(flag: Column | str) -> Column:
    """Check whether the flag is a truthy string (case-insensitive). Never returns null."""
    return F.coalesce(is_one_of(flag, TRUTHY_STRINGS), F.lit(False))


def is_low(score: Column | str) -> Column:
    """Check whether the score is exactly `Low`. Never returns null."""
    return F.equal_null(score, F.lit("Low"))


def valid_score(value: Column, score_field: str) -> Column:
    """Return the value if it is allowed for `score_field`, otherwise null."""
    return F.when(value.isin(*VALID_SCORES[score_field]), value)


def sentiment_value(sentiment: Column | str) -> Column:
    """Map `positive`, `neutral` and `negative` (exact match) to 2, 1 and 0, and the rest to null."""
    sentiment_map = F.create_map(
        *[F.lit(item) for pair in SENTIMENT_VALUES.items() for item in pair]
    )
    return F.try_element_at(sentiment_map, sentiment)


def sentiment_label(average: Column) -> Column:
    """Return the bucket label for an average sentiment value."""
    return _bucketize(
        average, SENTIMENT_THRESHOLDS, ("Negative", "Neutral", "Positive")
    )


def speed_label(percentile: Column) -> Column:
    """Return the bucket label for a speed percentile, or null for null input."""
    return _bucketize(percentile, PERCENTILE_THRESHOLDS, ("Fast", "Average", "Slow"))


def gauge_zone(
    value: Column, thresholds: tuple[float, float], lower_is_better: bool
) -> Column:
    """Classify a gauge value as `good`, `warn` or `bad`."""
    return _bucketize(
        value,
        thresholds,
        ("good", "warn", "bad") if lower_is_better else ("bad", "warn", "good"),
    )


def _bucketize(
    value: Column, thresholds: tuple[float, float], labels: tuple[str, str, str]
) -> Column:
    return (
        F.when(value < thresholds[0], labels[0])
        .when(value < thresholds[1], labels[1])
        .when(value >= thresholds[1], labels[2])
    )
