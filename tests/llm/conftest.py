"""Made-up documents with everything that a text column may hold."""

from __future__ import annotations

import pytest

# ids, texts and namesakes of columns that the operators add, made up for the tests
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score double, leaks int, "
           "toxicity string, shard string, `_words` int, `_runs` int, removed_words string, class_id string")


def odd_rows():
    long = " ".join(f"word{i % 977} and more{i}." for i in range(12_000))
    texts = [None, "", "   \n ", "?!", "word", "Word!", "È ß Ω 漢字 ́", long, long, "one two three four five six", None]
    rows = [(i, text, "en", "s", None, None, None, None, None, None, None, None, None) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "no id here", None, None, None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)
