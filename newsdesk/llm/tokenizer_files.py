"""Read tokenizer vocabularies from any file system accessible to Spark."""

import os

from pyspark.sql import SparkSession

from newsdesk import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read ``path`` as bytes, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Give the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to its folder."
            )
        directory = os.environ[TOKENIZER_DIR_ENV_VAR]
        # The variable is set on this machine, so a path without a scheme is local, regardless of
        # the default file system.
        base_uri = (
            directory if "://" in directory else f"file://{os.path.abspath(directory)}"
        )
        path = files.join(base_uri, default_name)
    if files.fingerprint(spark, path)["bytes"] > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer's vocabulary.")
    return files.read_bytes(spark, path)
