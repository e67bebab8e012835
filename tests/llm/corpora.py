"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame

from newsdesk.cluster import create_local_df
from tests.comparing import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ta ne ri mo sa li ka the and ing".split(),
    "bb": "zü ch sch ung ber keit pf ö der ein".split(),
    "cc": "ño ción que ado rr ez lla ía os ue".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words",
    "12 345 !!",
    "it's  they'll\n\n  indented\ttab \r\n",
    "É é İ ẞ\x1c\x85 \x00 ﬁ",
    "漢字かな交じり文 🙂👩‍👩‍👧 á",
    "<|endoftext|> <s> </s> <unk> <0x0A>",
    "echo " * 300,
]


def make_words(seed, n_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_prose(seed, n_words: int, language: str = "aa") -> str:
    """Generate synthetic text with twelve words per line."""
    words = make_words(seed, n_words, language)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_local_df(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(2)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_rows(df)}
