import os
import random
from pathlib import Path

import pyarrow as pa
import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture
def made_up_words(rng):
    """Return a function that generates ``count`` synthetic words, nearly all distinct."""
    syllables = [
        consonant + vowel for consonant in "bdgklmnprstvz" for vowel in "aeiouéü"
    ]
    return lambda count: [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)
    ]


@pytest.fixture
def docs_of(spark):
    """Return a factory for (``doc_id``, ``text``) DataFrames of up to 3 partitions, from texts or (id, text) pairs."""

    def create_docs(rows: list):
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        ids = pa.array([doc_id for doc_id, _ in pairs], pa.int64())
        texts = pa.array([text for _, text in pairs], pa.string())
        return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
            3
        )

    return create_docs


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
