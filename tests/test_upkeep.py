"""Tests for reusing artifacts of earlier jobs: vocabularies, merged corpora and saved networks."""

from pathlib import Path

import pytest

from newsdesk.plans import preparation, vocabulary
from newsdesk.sources.versions import get_current_folder
from newsdesk.streaming import feed
from tests import brute_force
from tests.brute_force import StoredModel
from tests.sample_data import read_rows, write_tables


def read_token_ids(spark, output_dir) -> dict[str, int]:
    entries = read_rows(get_current_folder(spark, output_dir), "vocabulary")
    return {entry["token"]: entry["token_id"] for entry in entries}


@pytest.mark.parametrize(
    "fit", [vocabulary.build_vocabulary, vocabulary.refresh_vocabulary]
)
def test_encoders_use_fitted_vocabulary(spark, odd_dir, odd_tables, tmp_path, fit):
    fit(spark, odd_dir, tmp_path, max_tokens=30)
    token_to_id = read_token_ids(spark, tmp_path)
    articles_df = preparation.encode_with_saved_vocab(spark, odd_dir, str(tmp_path))
    messages_df = feed.stream_encode_feed(
        spark, odd_dir, model_dir=get_current_folder(spark, tmp_path)
    )
    assert dict(articles_df.select("row_id", "token_ids").collect()) == {
        a["row_id"]: brute_force.encode_text(a["description"], token_to_id)
        for a in odd_tables["news_articles"]
    }
    assert dict(messages_df.select("message_id", "token_ids").collect()) == {
        m["message_id"]: brute_force.encode_text(m["text"], token_to_id)
        for m in odd_tables["news_feed"]
    }


def test_feed_is_encoded_with_persisted_vocabulary(
    spark, odd_dir, odd_tables, tmp_path
):
    rows = preparation.encode_with_fitted_vocab(
        spark, odd_dir, tmp_path / "out"
    ).collect()
    token_to_id = read_token_ids(spark, tmp_path / "out")
    expected = {
        m["message_id"]: (
            m["message_id"],
            m["row_id"],
            sequence,
            sequence.count(token_to_id["<unk>"]),
        )
        for m in odd_tables["news_feed"]
        for sequence in [brute_force.encode_text(m["text"], token_to_id)]
    }
    assert sorted(rows) == sorted(expected.values())
    invalid_vocab_dir = write_tables(
        tmp_path / "bad", {"saved_vocab": [{"token": "<pad>", "token_id": 0}]}
    )
    with pytest.raises(ValueError, match="reserved"):
        preparation.encode_with_fitted_vocab(
            spark, odd_dir, vocabulary_dir=invalid_vocab_dir
        )
