import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import documents
from tallyhouse.llm.documents import NULL_ID_SENTINEL, document_key, fetch_texts
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    ("broadcast_keys", "bloom_words"), [(1000, 1), (0, 1), (0, 20), (0, 2_000_000)]
)
def test_fetches_only_requested_texts_regardless_of_bloom_filter_saturation(
    docs_of, monkeypatch, broadcast_keys, bloom_words
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(documents, "BLOOM_WORDS", bloom_words)
    requested_rows = [(doc_id, f"wanted {doc_id}") for doc_id in range(300)]
    other_rows = [(doc_id, f"other {doc_id}") for doc_id in range(900)]
    docs = docs_of(
        [
            *requested_rows,
            *other_rows,
            *requested_rows[:5],
            (1000, None),
            (None, "wanted"),
            (None, "other"),
        ]
    )
    keys = docs.where(col("text").isNull() | col("text").startswith("wanted")).select(
        *document_key()
    )
    assert collect_sorted_rows(fetch_texts(docs, keys), "doc", "text") == [
        *requested_rows,
        (1000, None),
        (NULL_ID_SENTINEL, "wanted"),
    ]
