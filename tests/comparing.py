"""Helpers for comparing results and reading output files without Spark."""

import csv
import json
import math
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

import duckdb
from pyspark.sql import DataFrame

CSV_HEADER = "pos,true_label,predicted_label,row_index,description"


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def read_json_lines(folder: Path) -> list[dict]:
    def reject_constant(constant: str):
        raise AssertionError(f"{constant} is not JSON")

    lines = (
        line
        for part_file in folder.glob("part-*")
        for line in part_file.read_text().splitlines()
    )
    return [json.loads(line, parse_constant=reject_constant) for line in lines]


def read_csv(folder: Path) -> list[dict]:
    """Read all part files in filename order. Each file must start with the header."""
    part_files = sorted(folder.glob("part-*"))
    assert part_files
    records = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file, strict=True)
            assert ",".join(reader.fieldnames) == CSV_HEADER
            records += reader
    return [
        r | {"pos": int(r["pos"]), "row_index": int(r["row_index"])} for r in records
    ]


def read_per_model(folder: Path, read_fn) -> dict[str, list[dict]]:
    return {
        unquote(subdir.name.removeprefix("model=")): read_fn(subdir)
        for subdir in folder.glob("model=*")
    }


def _sort_key(row: dict) -> list:
    def normalize(value):
        if isinstance(value, list):
            return [normalize(item) for item in value]
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return None if isinstance(value, float) else value

    return [repr(normalize(row[name])) for name in sorted(row)]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        same_keys = left.keys() == right.keys()
        return same_keys and all(
            _is_close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right
