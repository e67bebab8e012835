from pathlib import Path

import numpy as np
import pytest
from newsdesk.plans import histories, histories_sql
from newsdesk.sources.versions import get_current_folder
from tests.comparing import assert_same_rows, read_json_lines, run_sql


def test_exported_documents_are_valid_json_with_all_fields(
    spark, small_dir, odd_dir, tmp_path
):
    for data_dir in (small_dir, odd_dir):
        histories.export_histories(spark, data_dir, tmp_path)
    documents = read_json_lines(Path(get_current_folder(spark, tmp_path)) / "histories")
    assert_same_rows(
        documents, run_sql(histories_sql.HISTORY_DOCUMENTS, odd_dir).to_pylist()
    )
