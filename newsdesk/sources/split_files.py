"""Load corpora that have one file or folder per split and no row ids."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsdesk.operators.corpus import require_columns
from newsdesk.operators.ranking import number_sliced_rows, with_file_place
from newsdesk.sources.reports import CSV_OPTIONS
from newsdesk.sources.tables import with_description

# Spark reads a quoted empty field as null unless nullValue is overridden, so set it to a Unicode
# noncharacter that does not occur in text. Unquoted empty fields are still read as null.
READ_OPTIONS = {
    "csv": CSV_OPTIONS
    | {"multiLine": True, "nullValue": "\uffff", "enforceSchema": False}
}


def load_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    file_format: str = "parquet",
    **options
) -> DataFrame:
    """Load splits in any format, e.g. ``{"train": ..., "test": ...}``, into a single corpus.

    ``pos`` is a record's index within its split, ordered by file name and then by position in the
    file. ``row_id`` is sequential across the splits in the order given. The ids are therefore
    deterministic, and the text is never shuffled. All records are kept regardless of label. The
    job fails if a split has no label column or no text column.
    """
    reader = spark.read.format(file_format).options(
        **READ_OPTIONS.get(file_format, {}) | options
    )
    split_dfs, row_id_offset = [], 0
    for split, path in paths.items():
        records_df = with_description(with_file_place(reader.load(path)))
        require_columns(records_df, "label")
        missing_columns = {
            name: lit(None)
            for name in ("title", "outlet")
            if name not in records_df.columns
        }
        numbered_df = number_sliced_rows(records_df.drop("pos"), []).withColumns(
            missing_columns
        )
        split_dfs.append(
            numbered_df.select(
                (col("pos") + row_id_offset).alias("row_id"),
                lit(split).alias("split"),
                "pos",
                col("label").try_cast("long").alias("label"),
                *(
                    col(name).cast("string")
                    for name in ("title", "description", "outlet")
                ),
            )
        )
        row_id_offset += numbered_df.count()
    return reduce(DataFrame.union, split_dfs)
