"""Column expressions for probabilities of default."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.values import flag

# Clip probabilities this far from 0 and 1 to keep the log loss finite.
LOG_LOSS_CLIP = 2.0**-52


def margin_to_probability(margin: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1.0 / (1.0 + F.exp(-margin))


def predicted_class(pred: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the prediction is strictly above the threshold, otherwise 0 (including for null)."""
    return flag(pred > threshold)


def snapped(pred: Column, low: float = 0.01, high: float = 0.95) -> Column:
    """Round predictions below ``low`` to 0 and above ``high`` to 1. Values at the bounds are unchanged."""
    return F.when(pred < low, 0.0).when(pred > high, 1.0).otherwise(pred)


def class_weight(label: Column, default_weight: float) -> Column:
    """Return a row's training weight, interpolated from 1 at label 0 to ``default_weight`` at label 1."""
    return label * float(default_weight) + (1 - label)


def row_log_loss(label: Column, pred: Column) -> Column:
    """Return the negative log probability of the true label, or null if either input is null."""
    true_label_prob = F.when(label == 1, pred).when(label == 0, 1.0 - pred)
    clipped = F.least(
        F.greatest(true_label_prob, F.lit(LOG_LOSS_CLIP)), F.lit(1.0 - LOG_LOSS_CLIP)
    )
    return F.when(true_label_prob.isNotNull(), -F.log(clipped))


def any_default_probability(pred: Column) -> Column:
    """Aggregate predictions into the probability that at least one loan defaults, assuming independence."""
    return 1.0 - F.coalesce(F.product(1.0 - pred), F.lit(1.0))
