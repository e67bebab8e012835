"""Expressions for 1-based corpus labels, 0-based model class ids and class names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, get, lit, raise_error, when

from newsdesk.defaults import CLASS_NAMES, N_CLASSES


def is_valid_label(
    label_col: str = "label", n_classes: int = N_CLASSES, base: int = 1
) -> Column:
    """Check that the label is in the valid class range. A null label returns false, not null."""
    return col(label_col).isNotNull() & col(label_col).between(
        base, base + n_classes - 1
    )


def label_to_class_id(label_col: str = "label", n_classes: int = N_CLASSES) -> Column:
    """Convert a 1-based label to a 0-based class id, or null if the label is invalid."""
    return when(is_valid_label(label_col, n_classes), col(label_col) - 1).cast("int")


def default_class_names(n_classes: int) -> tuple[str, ...]:
    """Return names for labels 1 to ``n_classes``: the four topics, then ``Class 5`` and so on."""
    extra_names = (f"Class {label}" for label in range(N_CLASSES + 1, n_classes + 1))
    return (*CLASS_NAMES[:n_classes], *extra_names)


def class_name(class_id_col: str, names: Sequence[str] = CLASS_NAMES) -> Column:
    """Map a 0-based class id to its name. Nulls are preserved; an unknown id fails the job."""
    error_message = concat(lit("No name for class "), col(class_id_col).cast("string"))
    return when(
        is_valid_label(class_id_col, len(names), base=0),
        get(lit(list(names)), class_id_col),
    ).when(col(class_id_col).isNotNull(), raise_error(error_message))
