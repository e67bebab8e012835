"""Strict parsing of JSON Lines records with Spark's built-in parser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    trim,
    when,
)

# Spark coerces any JSON value into a string field, so 3 and "3" would be indistinguishable. Every
# JSON string in a line, including field names, is therefore prefixed with a marker before parsing.
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
STRING_MARKER = "_"

FIELDS = ("label", "title", "description", "text")
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse ``label``, ``title`` and ``description`` from ``line``, and add parse status flags.

    The label must be a 64-bit integer and the text fields must be strings; otherwise they are null.
    Duplicate fields use the last value. ``is_object``: the line is exactly one valid JSON object.
    ``is_blank``: it is empty or only spaces. ``is_aliased``: the description fell back to ``text``.
    """
    parsed = col("_parsed")
    record = col("_record")
    is_valid_json = parsed["error"].isNull() & get(parsed["pair"], 1)["closes"]
    label, title, description, text = (record[STRING_MARKER + name] for name in FIELDS)
    return (
        # The generator blocks predicate pushdown, so each line is parsed once however it is used.
        lines.withColumn("_parsed", explode(array(_parse_as_pair("line"))))
        .withColumn("_record", when(is_valid_json, get(parsed["pair"], 0)))
        .select(
            *lines.columns,
            (trim("line") == "").alias("is_blank"),
            record.isNotNull().alias("is_object"),
            when(label.rlike(r"\A-?\d+\z"), label.try_cast("bigint")).alias("label"),
            _as_string(title).alias("title"),
            coalesce(_as_string(description), _as_string(text)).alias("description"),
            (_as_string(description).isNull() & _as_string(text).isNotNull()).alias(
                "is_aliased"
            ),
        )
    )


def _parse_as_pair(line_col: str) -> Column:
    """Parse the marked line as the first element of ``pair``; ``error`` is set on invalid syntax.

    Spark's parser ignores trailing content, so a sentinel is appended. It is the second element
    only if the line is exactly one value. Input cannot forge it, as its field name has no marker.
    """
    marked_line = regexp_replace(line_col, JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    fields = ", ".join(f"{STRING_MARKER}{name}: string" for name in FIELDS)
    return from_json(
        concat(lit('{"pair":['), marked_line, lit(',{"closes":true}]}')),
        f"pair array<struct<{fields}, closes: boolean>>, error string",
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )


def _as_string(field: Column) -> Column:
    return when(
        field.startswith(STRING_MARKER), substr(field, lit(len(STRING_MARKER) + 1))
    )
