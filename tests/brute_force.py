"""Naive reference implementations that process one row at a time in double precision."""

import json
from collections import Counter
from string import ascii_lowercase, digits

import numpy as np

from tests.sample_data import read_rows


def clean_text(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(
        c for c in text.lower() if c in ascii_lowercase + digits or c.isspace()
    ).strip()


def tokens(text: str | None) -> list[str]:
    return clean_text(text or "").split()


def parse_record(line: str) -> tuple | None:
    """Parse a line into (label, title, description), or return None if it is not a JSON object."""
    try:
        fields = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    label = fields.get("label")
    string_fields = {
        name: value for name, value in fields.items() if isinstance(value, str)
    }
    label = label if type(label) is int and -(2**63) <= label < 2**63 else None
    return (
        label,
        string_fields.get("title"),
        string_fields.get("description", string_fields.get("text")),
    )


def get_labelled_articles(articles: list[dict], split: str) -> list[dict]:
    labelled = (
        a for a in articles if a["split"] == split and a["label"] in (1, 2, 3, 4)
    )
    return sorted(labelled, key=lambda article: article["row_id"])


def encode_text(text: str | None, token_to_id: dict[str, int]) -> list[int]:
    return [
        token_to_id.get(token, token_to_id["<unk>"])
        for token in (tokens(text) + ["<pad>"] * 128)[:128]
    ]


def loss(logits: np.ndarray, label: int) -> float:
    return float(np.logaddexp.reduce(logits) - logits[label])


def compute_metrics(pairs: list[tuple[int, int]]) -> dict:
    counts = Counter(pairs)
    classes = sorted({value for pair in pairs for value in pair})
    matrix = np.array(
        [[counts[actual, predicted] for predicted in classes] for actual in classes]
    )
    return {
        "accuracy": float(matrix.trace() / len(pairs)),
        "macro_f1": float(
            np.mean(2 * matrix.diagonal() / (matrix.sum(0) + matrix.sum(1)))
        ),
        "confusion_matrix": matrix.tolist(),
    }


def cnn_logits(tensors: dict, vectors: np.ndarray) -> np.ndarray:
    activations = [
        np.tensordot(tensors["conv.weight"], vectors[t : t + 5].T)
        + tensors["conv.bias"]
        for t in range(len(vectors) - 4)
    ]
    return (
        tensors["fc.weight"] @ np.maximum(activations, 0).max(axis=0)
        + tensors["fc.bias"]
    )


def lstm_logits(tensors: dict, vectors: np.ndarray) -> np.ndarray:
    hidden = cell = np.zeros(tensors["weight_hh"].shape[1])
    for vector in vectors:
        input_proj = tensors["weight_ih"] @ vector + tensors["bias_ih"]
        i, f, g, o = np.split(
            input_proj + tensors["weight_hh"] @ hidden + tensors["bias_hh"], 4
        )
        cell = cell / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        hidden = np.tanh(cell) / (1 + np.exp(-o))
    return tensors["fc.weight"] @ hidden + tensors["fc.bias"]


class StoredModel:
    """A reference model loaded directly from its Parquet files."""

    def __init__(self, model_dir, kind: str):
        self.kind = kind
        self.ids = {
            row["token"]: row["token_id"] for row in read_rows(model_dir, "saved_vocab")
        }
        self.by_id = {
            row["token_id"]: row for row in read_rows(model_dir, "token_weights")
        }
        self.tensors = {
            row["tensor"].removeprefix(f"{kind}."): np.reshape(
                row["weights"], row["shape"]
            )
            for row in read_rows(model_dir, "layer_weights")
            if row["tensor"].startswith(kind)
        }

    def logits(self, text: str | None, masked: bool = False) -> np.ndarray:
        if self.kind == "linear":
            return self._linear_logits(text)
        token_ids = encode_text(text, self.ids)[: len(tokens(text)) if masked else None]
        vectors = np.array(
            [self.by_id[token_id][f"{self.kind}_vector"] for token_id in token_ids]
        )
        return {"cnn": cnn_logits, "lstm": lstm_logits}[self.kind](
            self.tensors, vectors
        )

    def predict(self, text: str | None, masked: bool = False) -> int:
        return int(self.logits(text, masked).argmax())

    def _linear_logits(self, text: str | None) -> np.ndarray:
        counts = Counter(self.ids[token] for token in tokens(text) if token in self.ids)
        tfidf = {
            token_id: n * self.by_id[token_id]["idf"] for token_id, n in counts.items()
        }
        norm = np.linalg.norm(list(tfidf.values())) or 1
        terms = (
            v / norm * np.array(self.by_id[token_id]["linear_coef"])
            for token_id, v in tfidf.items()
        )
        return self.tensors["bias"] + sum(terms)


def get_latest_messages(feed: list[dict]) -> list[dict]:
    sorted_messages = sorted(
        feed, key=lambda message: (message["sent_at"], message["message_id"])
    )
    return list({message["row_id"]: message for message in sorted_messages}.values())
