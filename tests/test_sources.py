import csv
import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from newsdesk.cluster import create_local_df
from newsdesk.files import ManagedFolder
from newsdesk.operators.records import parse_records
from newsdesk.sources import jsonl, reports
from newsdesk.sources.split_files import load_splits
from newsdesk.sources.tables import SCHEMAS, with_description
from newsdesk.sources.versions import VersionStore, get_current_folder, publishing
from tests import brute_force
from tests.comparing import read_per_model, read_csv, read_json_lines, collect_rows
from tests.running import session_settings
from tests.sample_data import EDGE_CASE_TEXTS

# Synthetic test data: maps each line to its expected label, title and description.
RECORDS = {
    '{"label": 3, "title": "t", "description": " d\\u00e9\\n"}': (3, "t", " dé\n"),
    ' {"text": "stand-in", "label": -9223372036854775808}\t': (
        -(2**63),
        None,
        "stand-in",
    ),
    '{"description": "", "text": "unused", "label": 9223372036854775808}': (
        None,
        None,
        "",
    ),
    '{"description": 5, "text": "_\\"", "label": "3", "title": ["t"]}': (
        None,
        None,
        '_"',
    ),
    '{"label": 3.0, "description": null}': (None, None, None),
    '{"label": 1e0, "Description": "other case"}': (None, None, None),
    '{"label": 1, "label": 2, "text": "a", "text": "b", "title": "t", "title": 1}': (
        2,
        None,
        "b",
    ),
    '{"meta": {"label": 1, "text": "nested"}}': (None, None, None),
    '{"title": {"a": 1, "a": 2}, "label": 1, "text": "x"}': (1, None, "x"),
    '{"title": [{"a": 1, "a": 2}, {"label": 4}], "label": 1, "text": "x"}': (
        1,
        None,
        "x",
    ),
    '{"title": {"b": {"a": 1, "a": 2}, "label": 4}, "text": "x"}': (None, None, "x"),
    '{"label": 1, "_seal": [1], "text": "\\ud83d\\ude42"}': (1, None, "🙂"),
    "{}": (None, None, None),
}
NON_OBJECT_LINES = [
    "",
    "\t",
    "null",
    "404",
    '"text"',
    "[]",
    '[{"label": 1}]',
    '{"label": 1',
    '{"label": 1} x',
    '{"label": 1}]',
    '{"label": 1},',
    '{"label": 1}{"label": 2}',
    '{"label": 1},{"label": 2}',
    '{"label": 1},{"_seal": "0"}]',
    '{"label": 1,}',
    "{'label': 1}",
    '{"label": 01}',
    '{"label": NaN}',
    '{"meta": "raw\ttab"}',
    '{"meta": "bad \\x escape"}',
]


def parse_lines(spark, lines):
    lines_df = create_local_df(spark, [(line,) for line in lines], "line string")
    parsed_rows = collect_rows(parse_records(lines_df).filter("is_object"))
    return {
        row["line"]: (row["label"], row["title"], row["description"])
        for row in parsed_rows
    }


def test_only_valid_json_objects_are_parsed_as_records(spark):
    assert parse_lines(spark, [*RECORDS, *NON_OBJECT_LINES]) == RECORDS


def test_parsing_fuzzed_lines_matches_strict_parser(spark):
    # Synthetic test data: valid lines with up to three random mutations each.
    rng, lines = random.Random(9), [
        '{"text": "' + 'say \\"a\\" \\u00e9 ' * 100_000 + '"}'
    ]
    fragments = [
        *'{}[]",:\\ \t\x00\xa0-+.e01/u',
        "",
        "null",
        '"closes":true',
        "},{",
        "}]",
    ]
    for line in rng.choices(list(RECORDS), k=60_000):
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(line))
            line = (
                line[:offset]
                + rng.choice(fragments)
                + line[offset + rng.randrange(3) :]
            )
        lines.append(line)
    # An unpaired surrogate has no UTF-8 encoding, so the two parsers cannot agree on it.
    lines = [line for line in lines if "\\ud" not in line]
    expected = {
        line: record for line in lines if (record := brute_force.parse_record(line))
    }
    assert parse_lines(spark, lines) == expected


def test_write_line_files_preserves_file_names_and_line_order(spark, tmp_path):
    names = ["train/a b=%.jsonl", "train/deep/b.jsonl.gz", "test/ä.jsonl"]
    rows = [
        (name, n, f" line {n}" * (n % 3)) for n in range(50, 0, -1) for name in names
    ]
    jsonl.write_line_files(
        create_local_df(spark, rows, SCHEMAS["news_lines"]), str(tmp_path)
    )
    written = [path for path in tmp_path.rglob("[!.]*") if path.is_file()]
    assert sorted(str(path.relative_to(tmp_path)) for path in written) == sorted(names)
    for path in written:
        content = (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        assert content.decode().splitlines() == [
            f" line {n}" * (n % 3) for n in range(1, 51)
        ]


def test_large_gzip_file_is_compressed_and_parsed_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jsonl, "MEMBER_BYTES", 5000)
    rows = [("train/hot.jsonl.gz", n, f'{{"label": {n}}}') for n in range(1, 5001)]
    lines_df = create_local_df(
        spark, [*rows, ("train/cold.jsonl", 1, "{}")], SCHEMAS["news_lines"]
    )
    jsonl.write_line_files(lines_df, str(tmp_path))
    compressed = (tmp_path / "train" / "hot.jsonl.gz").read_bytes()
    assert gzip.decompress(compressed).decode().splitlines() == [
        line for *_, line in rows
    ]
    assert compressed.count(compressed[:10]) > 8

    paths = {"train": str(tmp_path / "train")}
    partition_counts_df = (
        jsonl.read_jsonl(spark, paths).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [n for _, n in partition_counts_df.collect()]
    assert sum(partition_sizes) == 5001 and max(partition_sizes) < 1000
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = (
            jsonl.read_numbered_lines(spark, paths)
            .filter("line != '{}'")
            .drop("file_name")
        )
        assert sorted(numbered_df.collect()) == [row[1:] for row in rows]
        assert (
            "hashpartitioning"
            not in numbered_df._jdf.queryExecution().executedPlan().toString()
        )


def test_unsafe_file_names_stay_in_output_dir_and_are_readable(spark, tmp_path):
    names = [
        "train/../../x.jsonl",
        "train/_a.jsonl",
        "train/.b.jsonl.gz",
        "train/12:00 [*].jsonl",
    ]
    lines_df = create_local_df(
        spark, [(name, 1, "{}") for name in names], SCHEMAS["news_lines"]
    )
    jsonl.write_line_files(lines_df, str(tmp_path / "files"))
    assert not (tmp_path / "x.jsonl").exists()
    assert (
        jsonl.read_jsonl(spark, {"train": str(tmp_path / "files" / "train")}).count()
        == 4
    )


def test_strict_mode_fails_on_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "good.jsonl").write_text('{"label": 1, "text": "a"}\r\n\r\n  \n')
    paths = {"train": str(tmp_path)}
    assert jsonl.read_jsonl(spark, paths, strict=True).collect() == [
        ("train", 1, None, "a")
    ]
    (tmp_path / "bad.jsonl").write_text('{"label": 1')
    assert jsonl.read_jsonl(spark, paths).count() == 1
    with pytest.raises(PySparkException, match="Malformed JSON line"):
        jsonl.read_jsonl(spark, paths, strict=True).collect()


def test_falls_back_to_text_only_when_description_column_is_missing(spark):
    df = create_local_df(spark, [("a", "b")], "description string, text string")
    assert with_description(df).first()["description"] == "a"
    assert with_description(df.drop("description")).first()["description"] == "b"
    with pytest.raises(ValueError, match="No text column"):
        with_description(spark.range(1))


def test_splits_are_loaded_from_their_own_paths(spark, tmp_path):
    (tmp_path / "a.csv").write_text("label,text\n1,x\n")
    (tmp_path / "b.csv").write_text("description,label,title\ny,2,t\n")
    paths = {"train": str(tmp_path / "a.csv"), "test": str(tmp_path / "b.csv")}
    assert sorted(load_splits(spark, paths, "csv").collect()) == [
        (0, "train", 0, 1, None, "x", None),
        (1, "test", 0, 2, "t", "y", None),
    ]
    for header, expected_error in [
        ("title,text", "label"),
        ("label,title", "No text column"),
    ]:
        (tmp_path / "a.csv").write_text(f"{header}\n1,x\n")
        with pytest.raises(ValueError, match=expected_error):
            load_splits(spark, paths, "csv")


def test_csv_load_preserves_text_and_record_order(spark, tmp_path):
    texts = [None, *EDGE_CASE_TEXTS, "a\r\nb\r", "#"]
    records = [(n or None, text, text) for n, text in enumerate(texts)]
    for file_index, start in enumerate(range(0, len(records), 4)):
        with (tmp_path / f"{file_index:02}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
            writer.writerows([("label", "title", "text"), *records[start : start + 4]])
    loaded_df = load_splits(spark, {"train": str(tmp_path)}, "csv").orderBy("row_id")
    assert loaded_df.select("label", "title", "description").collect() == records


def test_error_files_are_standard_csv_sorted_by_position(spark, tmp_path):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["#hash", '"', "nul\x00"]
    rows = [
        ("a/b: c", pos, "World", "Sports", -pos, text) for pos, text in enumerate(texts)
    ]
    schema = "model string, pos long, true_label string, predicted_label string, row_index long"
    errors_df = create_local_df(spark, rows[::-1], f"{schema}, description string")
    reports.write_errors_csv(errors_df, str(tmp_path / "csv"), ["a/b: c", "no/errors"])
    records_by_model = read_per_model(tmp_path / "csv", read_csv)
    assert [record["description"] for record in records_by_model.pop("a/b: c")] == texts
    assert records_by_model == {"no/errors": []}


def test_history_json_preserves_empty_and_null_fields(spark, tmp_path):
    schema = "model string, train_loss array<double>, val_loss array<double>, stopped_epoch int"
    history_df = create_local_df(spark, [("CNN", [0.5], [], None)], schema)
    reports.write_history_json(history_df, str(tmp_path / "h"))
    assert read_per_model(tmp_path / "h", read_json_lines) == {
        "CNN": [{"train_loss": [0.5], "val_loss": [], "stopped_epoch": None}]
    }


def test_current_version_changes_only_after_successful_publish(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_current_folder(spark, tmp_path)
    with publishing(spark, tmp_path) as first_version:
        pass
    with pytest.raises(KeyboardInterrupt), publishing(spark, tmp_path):
        raise KeyboardInterrupt
    assert get_current_folder(spark, tmp_path) == first_version
    with publishing(spark, tmp_path) as third_version:
        assert get_current_folder(spark, tmp_path) == first_version
    assert get_current_folder(spark, tmp_path) == third_version != first_version


def test_version_is_reused_only_for_same_build_config(spark, tmp_path):
    built_dirs = []
    for config in ({"sizes": (1, 2)}, {"sizes": (1, 2)}, {"sizes": (1, 3)}):
        assert (
            VersionStore(spark, tmp_path).reuse_or_build(config, built_dirs.append)
            == built_dirs[-1]
        )
    assert len(built_dirs) == 2


def test_writer_deletes_only_folders_it_created(spark, tmp_path):
    previous_store = VersionStore(spark, tmp_path)
    current_store = VersionStore(spark, tmp_path)
    for writer in (previous_store, current_store, current_store):
        with writer.publish():
            pass
    current_store.discard_own(keep=["v000003"])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v000001", "v000003"]
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
