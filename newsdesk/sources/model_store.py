"""Read and write models stored as three Parquet tables in one folder.

``saved_vocab`` maps tokens to ids, ``token_weights`` holds each model's per-token weights, and
``layer_weights`` has one row per remaining tensor. Several models may share the tables. Models
saved by this module can be loaded by any job that accepts a model folder.
"""

import json
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from newsdesk import files
from newsdesk.cluster import collect_bounded, run_concurrently
from newsdesk.defaults import CLASS_NAMES, PAD, UNKNOWN
from newsdesk.kernels.layers import Tensors, as_tensors
from newsdesk.kernels.lookup import TokenLookup, list_sizes, to_lists, to_matrix
from newsdesk.kernels.network import KERNELS, Network
from newsdesk.operators.classifiers import LinearClassifier, SequenceClassifier
from newsdesk.operators.encoding import build_lookup
from newsdesk.operators.tfidf import TfIdf
from newsdesk.sources.tables import read_table, table_path, write_table
from newsdesk.sources.versions import get_current_folder

TOKEN_COLUMNS = {
    "cnn": ["cnn_vector"],
    "lstm": ["lstm_vector"],
    "linear": ["idf", "linear_coef"],
}
MAX_MODEL_TOKENS = 1_000_000
MAX_TENSORS = 100

# Stores class names and network input settings. Defaults apply if the file is missing.
SETTINGS_FILE = "network.json"


def load_models(
    spark: SparkSession, model_dir: str, kinds: Sequence[str]
) -> dict[str, SequenceClassifier | LinearClassifier]:
    """Load the requested model kinds: "cnn", "lstm" or "linear".

    Raises ValueError if weights are missing or have the wrong shape.
    """
    unknown_kinds = [kind for kind in kinds if kind not in TOKEN_COLUMNS]
    if unknown_kinds:
        raise ValueError(
            f"Unknown models {unknown_kinds}; choose from {sorted(TOKEN_COLUMNS)}."
        )
    weight_columns = [column for kind in kinds for column in TOKEN_COLUMNS[kind]]
    (lookup, token_weights), layers, settings = run_concurrently(
        spark,
        lambda: _read_tokens(spark, model_dir, weight_columns),
        lambda: collect_bounded(
            read_table(spark, model_dir, "layer_weights"), MAX_TENSORS, "tensors"
        ),
        lambda: _read_settings(spark, model_dir),
    )
    tables = _SavedTables(
        lookup, token_weights, layers, tuple(settings.pop("class_names"))
    )
    return {
        kind: tables.network(kind, settings) if kind in KERNELS else tables.linear()
        for kind in kinds
    }


def load_model(
    spark: SparkSession, model_dir: str, kind: str
) -> SequenceClassifier | LinearClassifier:
    return load_models(spark, model_dir, [kind])[kind]


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``token`` and ``token_id`` from a saved model or a job's fitted vocabulary.

    ``folder`` is a model folder, a job's output folder, or one version of that job's results.
    """
    for name in ("saved_vocab", "vocabulary"):
        if files.exists(spark, table_path(folder, name)):
            return read_table(spark, folder, name).selectExpr(
                "token", "bigint(token_id) token_id"
            )
    return read_vocabulary(spark, get_current_folder(spark, folder))


def load_tfidf(spark: SparkSession, model_dir: str) -> TfIdf:
    """Load the linear model's TF-IDF vectorizer without its coefficients."""
    return _build_tfidf(*_read_tokens(spark, model_dir, ["idf"]))


def save_network(
    spark: SparkSession, model: SequenceClassifier, model_dir: str
) -> None:
    save_networks(spark, [model], model_dir)


def save_networks(
    spark: SparkSession, models: Sequence[SequenceClassifier], model_dir: str
) -> None:
    """Save networks of different kinds that share a vocabulary, classes and input settings."""
    first_model = models[0]
    embeddings = {}
    layers = {}
    for model in models:
        kind = model.network.kind
        tensors = as_tensors(model.weights.astype(np.float32), model.network.shapes)
        embeddings[f"{kind}_vector"] = to_lists(tensors.pop("embedding"))
        layers |= {f"{kind}.{name}": tensor for name, tensor in tensors.items()}
    vocabulary = {
        "token": first_model.lookup.tokens,
        "token_id": first_model.row_token_ids[first_model.lookup.ids],
    }
    _write_tables(
        spark,
        model_dir,
        vocabulary,
        {"token_id": first_model.row_token_ids} | embeddings,
        layers,
    )
    network = first_model.network
    _write_settings(
        spark,
        model_dir,
        first_model,
        max_length=network.max_length,
        masked=network.masked,
    )


def save_linear(spark: SparkSession, model: LinearClassifier, model_dir: str) -> None:
    """Save a linear model, prepending any missing reserved tokens with zero weights."""
    feature_tokens = model.tfidf.tokens
    missing_reserved = [
        token for token in (PAD, UNKNOWN) if pc.index(feature_tokens, token).as_py() < 0
    ]
    tokens = pa.concat_arrays(
        [pa.array(missing_reserved, feature_tokens.type), feature_tokens]
    )
    token_ids = np.arange(len(tokens))
    pad_width = (len(missing_reserved), 0)
    coefficients = np.pad(model.coefficients.astype(np.float32), (pad_width, (0, 0)))
    _write_tables(
        spark,
        model_dir,
        {"token": tokens, "token_id": token_ids},
        {
            "token_id": token_ids,
            "idf": np.pad(model.tfidf.idf, pad_width),
            "linear_coef": to_lists(coefficients),
        },
        {"linear.bias": model.bias.astype(np.float32)},
    )
    _write_settings(spark, model_dir, model)


class _SavedTables(NamedTuple):
    """In-memory copy of the three model tables. Weights are validated as each model is built."""

    lookup: TokenLookup
    token_weights: pa.Table
    layers: pa.Table
    class_names: tuple[str, ...]

    @property
    def n_classes(self) -> int:
        return len(self.class_names)

    def network(self, kind: str, settings: dict) -> SequenceClassifier:
        embeddings = self.token_weights[f"{kind}_vector"]
        embed_dim = int(list_sizes(embeddings).max())
        if embed_dim == 0:
            raise ValueError(f"The weights {kind}_vector are missing.")
        self._tensor(f"{kind}.fc.bias", (self.n_classes,))
        network = Network(
            kind,
            n_tokens=len(embeddings),
            embed_dim=embed_dim,
            hidden=self._layer(f"{kind}.fc.weight")[1].size // self.n_classes,
            n_classes=self.n_classes,
            pad_id=self.lookup.pad_id,
            **settings,
        )
        tensors = [
            (
                _require_finite(to_matrix(embeddings, embed_dim), f"{kind}_vector")
                if name == "embedding"
                else self._tensor(f"{kind}.{name}", shape)
            )
            for name, shape in network.shapes.items()
        ]
        weights = np.concatenate([tensor.ravel() for tensor in tensors])
        row_token_ids = self.token_weights["token_id"].to_numpy()
        return SequenceClassifier(
            network, weights, self.lookup, row_token_ids, self.class_names
        )

    def linear(self) -> LinearClassifier:
        coefficients = to_matrix(self.token_weights["linear_coef"], self.n_classes)
        return LinearClassifier(
            _build_tfidf(self.lookup, self.token_weights),
            _require_finite(coefficients[self.lookup.ids], "linear_coef"),
            self._tensor("linear.bias", (self.n_classes,)),
        )

    def _layer(self, name: str) -> tuple[tuple[int, ...], np.ndarray]:
        rows = self.layers.filter(pc.equal(self.layers["tensor"], name))
        if rows.num_rows != 1:
            raise ValueError(f"The tensor {name} is missing or stored twice.")
        shape = tuple(pc.list_flatten(rows["shape"]).to_pylist())
        return shape, pc.list_flatten(rows["weights"]).to_numpy()

    def _tensor(self, name: str, expected_shape: tuple[int, ...]) -> np.ndarray:
        shape, values = self._layer(name)
        if shape != expected_shape or values.size != math.prod(expected_shape):
            raise ValueError(
                f"Wrong shape for {name}: {values.size} values as {shape}, expected {expected_shape}."
            )
        return _require_finite(values, name).reshape(shape)


def _read_tokens(
    spark: SparkSession, model_dir: str, weight_columns: Sequence[str]
) -> tuple[TokenLookup, pa.Table]:
    """Return a token-to-row-index lookup and the token weights it indexes, sorted by token id."""

    def collect_sorted(name: str, *columns: str) -> pa.Table:
        df = read_table(spark, model_dir, name).select("token_id", *columns)
        return collect_bounded(df, MAX_MODEL_TOKENS, name).sort_by("token_id")

    vocabulary, weights = run_concurrently(
        spark,
        lambda: collect_sorted("saved_vocab", "token"),
        lambda: collect_sorted("token_weights", *weight_columns),
    )
    row_indices = pc.index_in(
        vocabulary["token_id"], weights["token_id"].combine_chunks()
    )
    if row_indices.null_count:
        raise ValueError(
            f"Weights are missing for {row_indices.null_count} tokens of the vocabulary."
        )
    return (
        build_lookup(pa.table({"token": vocabulary["token"], "token_id": row_indices})),
        weights,
    )


def _build_tfidf(lookup: TokenLookup, token_weights: pa.Table) -> TfIdf:
    return TfIdf(
        lookup.tokens,
        _require_finite(token_weights["idf"].to_numpy()[lookup.ids], "idf"),
    )


def _require_finite(values: np.ndarray, name: str) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError(f"Some weights of {name} are missing or not finite.")
    return values


def _read_settings(spark: SparkSession, model_dir: str) -> dict:
    path = files.join(model_dir, SETTINGS_FILE)
    settings = (
        json.loads(files.read_bytes(spark, path)) if files.exists(spark, path) else {}
    )
    return {"class_names": CLASS_NAMES} | settings


def _write_settings(
    spark: SparkSession,
    model_dir: str,
    model: SequenceClassifier | LinearClassifier,
    **settings,
) -> None:
    content = json.dumps({"class_names": model.class_names, **settings})
    files.write_bytes(spark, files.join(model_dir, SETTINGS_FILE), content.encode())


def _write_tables(
    spark: SparkSession,
    model_dir: str,
    vocabulary: dict,
    token_weights: dict,
    tensors: Tensors,
) -> None:
    layers = {
        "tensor": list(tensors),
        "shape": pa.array(
            [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
        ),
        "weights": [tensor.ravel() for tensor in tensors.values()],
    }

    def write(name: str, columns: dict) -> None:
        write_table(
            spark.createDataFrame(pa.table(columns)).coalesce(1), model_dir, name
        )

    run_concurrently(
        spark,
        partial(write, "saved_vocab", vocabulary),
        partial(write, "token_weights", token_weights),
        partial(write, "layer_weights", layers),
    )
