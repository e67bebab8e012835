"""Column expressions for logits (arrays of raw class scores) and losses."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    exp,
    get,
    log,
    when,
)

from newsdesk.defaults import N_CLASSES


def is_finite(value: Column) -> Column:
    """Check that a value is not null, infinite or NaN. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def are_valid_logits(logits_col: str = "logits", n_classes: int = N_CLASSES) -> Column:
    """Check that there is exactly one finite logit per class. Never returns null."""
    finite_checks = (is_finite(get(logits_col, index)) for index in range(n_classes))
    return reduce(
        operator.and_, finite_checks, array_size(logits_col).eqNullSafe(n_classes)
    )


def argmax(values: Column | str) -> Column:
    """Return the 0-based index of the maximum value, breaking ties by lowest index."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def cross_entropy(
    logits_col: str = "logits", label_col: str = "label", n_classes: int = N_CLASSES
) -> Column:
    """Compute per-row softmax cross-entropy (natural log), using log-sum-exp to avoid overflow."""
    sum_exp = reduce(operator.add, _shifted_exponentials(logits_col, n_classes))
    return array_max(logits_col) - get(logits_col, label_col) + log(sum_exp)


def softmax(logits_col: str = "logits", n_classes: int = N_CLASSES) -> Column:
    """Convert logits to class probabilities that sum to 1."""
    exp_terms = _shifted_exponentials(logits_col, n_classes)
    sum_exp = reduce(operator.add, exp_terms)
    return array(*(term / sum_exp for term in exp_terms))


def _shifted_exponentials(logits_col: str, n_classes: int) -> list[Column]:
    max_logit = array_max(logits_col)
    return [exp(get(logits_col, index) - max_logit) for index in range(n_classes)]
