"""Column expressions that convert a classifier's log-odds to probabilities, flags and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p, when

# A comment is flagged for a target when its probability is strictly above this value.
DEFAULT_THRESHOLDS = {"positive": 0.2, "negative": 0.25}
FLAG_COLUMNS = {"positive": "pos", "negative": "neg"}


def log_odds(classifier: str) -> Column:
    """Return the classifier's log-odds column, as added by a model's ``score`` method."""
    return col(f"z_{classifier}")


def sigmoid(z: Column) -> Column:
    """Convert the log-odds ``z`` to a probability."""
    return 1.0 / (1.0 + exp(-z))


def probability(classifier: str) -> Column:
    """Return the classifier's predicted probability for a scored row."""
    return sigmoid(log_odds(classifier))


def probabilities(prefix: str = "p_") -> list[Column]:
    """Return the probability columns of a scored row, by default ``p_positive``, ``p_negative``."""
    return [probability(target).alias(prefix + target) for target in FLAG_COLUMNS]


def flag(classifier: str, threshold: float) -> Column:
    """Return 1 if a scored row's probability is strictly above ``threshold``, otherwise 0."""
    return (probability(classifier) > threshold).cast("int")


def log_loss(z: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true class, finite for any finite ``z``."""
    negative_margin = when(label == 1, -z).otherwise(z)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(z)))
