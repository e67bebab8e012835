"""Small edge-case test tables. All data, including the malformed text and JSON, is synthetic."""

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DOUBLE = pa.float64()
INSTANT = pa.timestamp("us", "UTC")
DOUBLES = pa.list_(DOUBLE)
FLOATS = pa.list_(pa.float32())

COLUMNS = {
    "news_articles": dict(
        row_id=LONG, split=TEXT, label=LONG, title=TEXT, description=TEXT, outlet=TEXT
    ),
    "news_lines": dict(file_name=TEXT, line_no=LONG, line=TEXT),
    "news_feed": dict(
        message_id=LONG,
        row_id=LONG,
        label=LONG,
        title=TEXT,
        text=TEXT,
        outlet=TEXT,
        sent_at=INSTANT,
        received_at=INSTANT,
    ),
    "model_scores": dict(
        model=TEXT, row_id=LONG, label=INT, logits=DOUBLES, scored_at=INSTANT
    ),
    "loss_log": dict(
        entry_id=LONG,
        run_id=LONG,
        epoch=INT,
        phase=TEXT,
        batch=INT,
        n_rows=INT,
        loss=DOUBLE,
        logged_at=INSTANT,
    ),
    "run_histories": dict(
        history_id=LONG,
        model=TEXT,
        train_loss=DOUBLES,
        val_loss=DOUBLES,
        stopped_epoch=INT,
    ),
    "documents": dict(doc_id=LONG, text=TEXT),
    "saved_vocab": dict(token=TEXT, token_id=LONG),
    "token_weights": dict(
        token_id=LONG,
        cnn_vector=FLOATS,
        lstm_vector=FLOATS,
        idf=DOUBLE,
        linear_coef=FLOATS,
    ),
    "layer_weights": dict(tensor=TEXT, shape=pa.list_(INT), weights=FLOATS),
}

START_TIME = datetime(2024, 3, 1, 20, tzinfo=UTC)
COMMON_WORDS = [f"w{number}" for number in range(40)]
TOPIC_WORDS = {
    label: [f"t{label}x{number}" for number in range(6)] for label in (1, 2, 3, 4)
}
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "!!!",
    "NULL",
    "<pad> <unk>",
    'say "w1", ok',
    "w1\\w2 \\$5 \\",
    " w3\nw4 \r\n w5\r",
    "w1\xa0w2\x1fw3\u3000w4\u200bw5\x85w6",
    "Café Straße \u0130\u212a 東京 🙂",
    " ".join(COMMON_WORDS * 4)[: 128 * 3],
    " ".join(["w7"] * 124),
    " ".join(["w8", "w9"] * 64),
    " ".join(COMMON_WORDS * 8 + ["onlyattheend"] * 9),
]


def make_table(name: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], n_files: int = 1
) -> str:
    """Append rows to each table in ``data_dir`` as new Parquet files."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(n_files):
            arrow_table = pa.Table.from_pylist(
                rows[part::n_files], pa.schema(COLUMNS[name])
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    articles = _make_articles(rng)
    return {
        "news_articles": articles,
        "news_lines": _make_lines(rng),
        "news_feed": _make_feed(rng, articles),
        "model_scores": _make_scores(rng, articles),
        "loss_log": _make_loss_log(rng),
        "run_histories": _make_histories(rng),
        "documents": make_table(
            "documents", [(a["row_id"], a["description"]) for a in articles]
        ),
        **make_model_tables(),
    }


def make_model_tables() -> dict[str, list[dict]]:
    """Build tiny models with sparse, partly negative token IDs; special tokens are not 0 and 1."""
    rng = np.random.default_rng(11)
    tokens = [*COMMON_WORDS[:30], "<unk>", *sum(TOPIC_WORDS.values(), []), "<pad>"]
    ids = (rng.permutation(len(tokens)) * 10**10 - 7 * 10**10 + 3).tolist()

    def random_weights(*shape: int) -> list[float]:
        return rng.normal(0, 0.5, math.prod(shape)).astype(np.float32).tolist()

    shapes = {
        "cnn.conv.weight": [6, 3, 5],
        "cnn.conv.bias": [6],
        "cnn.fc.weight": [4, 6],
        "cnn.fc.bias": [4],
        "lstm.weight_ih": [20, 3],
        "lstm.weight_hh": [20, 5],
        "lstm.bias_ih": [20],
        "lstm.fc.weight": [4, 5],
        "lstm.fc.bias": [4],
        "linear.bias": [4],
    }
    layers = [(name, shape, random_weights(*shape)) for name, shape in shapes.items()]
    # Bias the input gate low and the forget gate high so the cell state survives the padding.
    layers.append(("lstm.bias_hh", [20], [-4.0] * 5 + [5.0] * 5 + [0.0] * 10))
    weights = [
        (
            n,
            random_weights(3),
            random_weights(3),
            rng.uniform(0.5, 3),
            random_weights(4),
        )
        for n in ids
    ]
    return {
        "saved_vocab": make_table("saved_vocab", list(zip(tokens, ids))),
        "token_weights": make_table("token_weights", weights[::-1]),
        "layer_weights": make_table("layer_weights", layers),
    }


def _text(rng: random.Random, label: int | None) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    words = rng.choices(COMMON_WORDS, k=rng.choice([0, 3, 8, 14, 30, 70]))
    words += rng.choices(TOPIC_WORDS.get(label, COMMON_WORDS), k=3)
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


def _random_label(rng: random.Random) -> int | None:
    return rng.choice([1] * 14 + [2] * 8 + [3] * 6 + [4] * 5 + [None, 0, 5, -(2**63)])


def _random_outlet(rng: random.Random) -> str | None:
    return rng.choice(["Wire"] * 4 + ["wire", "Wire ", "", "Zeitung ä", None])


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        hours=rng.randrange(0, 60, 4), microseconds=-rng.randrange(2)
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicate rows, skewed so that one row makes up about a third of the table."""
    duplicated = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(duplicated)
    return duplicated


def _make_articles(rng: random.Random) -> list[dict]:
    ids = [
        -(2**63),
        2**63 - 1,
        0,
        -1,
        *(rng.getrandbits(64) - 2**63 for _ in range(296)),
    ]
    rows = []
    for index, row_id in enumerate(ids):
        label = _random_label(rng)
        split = "test" if index % 3 == 2 else "train"
        rows.append(
            (row_id, split, label, "Title", _text(rng, label), _random_outlet(rng))
        )
    return make_table("news_articles", rows)


def _make_lines(rng: random.Random) -> list[dict]:
    invalid_lines = [
        "",
        "  ",
        "\t",
        "null",
        "404",
        '"text"',
        "[1]",
        '{"label": 1, "text": "cut',
        "{} x",
    ]
    rows = []
    for name in [
        "train/b.jsonl",
        "train/B 1.jsonl.gz",
        "test/ä.jsonl",
        "test/z.jsonl.gz",
    ]:
        for line_no in [*range(1, 30), 2**20, 2**40]:
            record = {
                "label": rng.choice(
                    [1, 2, 3, 4] * 3 + [None, "3", 3.0, 0, 2**63, True]
                ),
                "title": rng.choice(["Title", None, 7]),
                rng.choice(["description", "text"]): _text(rng, 1),
                rng.choice(["text", "meta"]): rng.choice(["other", {"label": 2}]),
            }
            line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
            rows.append(
                (
                    name,
                    line_no,
                    rng.choice(invalid_lines) if rng.random() < 0.2 else line,
                )
            )
    rng.shuffle(rows)
    return make_table("news_lines", rows)


def _make_feed(rng: random.Random, articles: list[dict]) -> list[dict]:
    row_ids = (
        [article["row_id"] for article in articles[:40]]
        + list(range(100, 140))
        + [7] * 40
    )
    rows = []
    for message_id in rng.sample(range(-(10**6), 10**6), 200):
        label = _random_label(rng)
        sent_at = _random_timestamp(rng)
        payload = (
            label,
            rng.choice(["New", None]),
            _text(rng, label),
            _random_outlet(rng),
        )
        rows.append((message_id, rng.choice(row_ids), *payload, sent_at, sent_at))
    return make_table("news_feed", _with_duplicates(rng, rows))


def _make_scores(rng: random.Random, articles: list[dict]) -> list[dict]:
    label_to_class = {1: 0, 2: 1, 3: 2, 4: 3, 0: -1, 5: 4}
    test_labels = {
        a["row_id"]: label_to_class.get(a["label"])
        for a in articles
        if a["split"] == "test"
    }
    unmatched_labels = {
        articles[0]["row_id"]: 1,
        articles[1]["row_id"]: 2**31 - 1,
        12345: 0,
    }
    edge_case_logits = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 5,
        [2.0] * 4,
        [0.0, 3000.0, 3000.0, -0.0],
    ]
    edge_case_logits += [[0.0, 1.0, value, 2.0] for value in NON_FINITE_VALUES]
    rows = []
    for model in ["cnn", "LSTM", "lstm", "svm/2 ä=%"]:
        for row_id, label in rng.sample(
            sorted((test_labels | unmatched_labels).items()), 90
        ):
            logits = [
                rng.randrange(4) + 1.0 * (label == class_index)
                for class_index in range(4)
            ]
            logits = (
                rng.choice(edge_case_logits) if rng.random() < 0.15 and rows else logits
            )
            label = rng.choice([0, None]) if rng.random() < 0.05 else label
            rows.append((model, row_id, label, logits, _random_timestamp(rng)))
    for row_id, label in test_labels.items():
        correct_logits = [float(label == class_index) for class_index in range(4)]
        rows.append(
            ("constant", row_id, label, [0.0, 0.0, 1.0, 0.0], _random_timestamp(rng))
        )
        if label in (0, 3):
            rows += [
                (model, row_id, label, correct_logits, START_TIME)
                for model in ("007", "perfect: two")
            ]
    rows.append(("broken", 1, 1, None, START_TIME))
    return make_table("model_scores", _with_duplicates(rng, rows))


def _random_loss(rng: random.Random) -> float | None:
    return (
        rng.choice(NON_FINITE_VALUES)
        if rng.random() < 0.12
        else rng.randrange(1, 9) / 8
    )


def _make_loss_log(rng: random.Random) -> list[dict]:
    entries = []
    for run_id in range(-5, 35):
        epochs = [*range(1, rng.randrange(2, 14)), *range(2, rng.randrange(6))]
        for epoch in epochs:
            batches = [] if run_id % 7 == 0 else [0, 1, None][: rng.randrange(4)]
            entries += [(run_id, epoch, "train", batch) for batch in batches]
            if run_id % 5 and rng.random() < 0.85:
                entries.append((run_id, epoch, "val", None))
    rows = [
        (
            entry_id,
            *entry,
            rng.randrange(1, 257),
            _random_loss(rng),
            _random_timestamp(rng),
        )
        for entry_id, entry in enumerate(entries)
    ]
    return make_table("loss_log", _with_duplicates(rng, rows))


def _make_histories(rng: random.Random) -> list[dict]:
    def random_losses() -> list | None:
        if rng.random() < 0.1:
            return None
        return [_random_loss(rng) for _ in range(rng.randrange(6))]

    models = ["CNN", "CNN", "cnn", "LSTM", None]
    stopped_epochs = [None, 1, 3, 9]
    rows = [
        (
            history_id,
            rng.choice(models),
            random_losses(),
            random_losses(),
            rng.choice(stopped_epochs),
        )
        for history_id in rng.sample(range(-500, 500), 120)
    ]
    return make_table("run_histories", rows)
