"""Stages keep every column of the documents, whatever its name."""

import pytest

from sessionlens.llm import exact_dedup, near_dedup, repeated_passages, toxicity

#: Names that operators use themselves, and awkward ones.
NAMES = ["_toxicity", "_digest", "_id", "_sha256", "_number", "_hash", "_spans", "_kept", "_rows", "id", "text_hash",
         "node", "a b", "x.y", "`", "column 3", "toxic"]


@pytest.fixture(scope="module")
def docs(spark):
    """Four different made-up texts, the first with a copy."""
    texts = ["one " * 30, "two words and some more of them", None, "a last text", "one " * 30]
    rows = [(i, t, *(f"{n} {i}" for n in NAMES)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", *NAMES])


@pytest.mark.parametrize("stage, left", [
    (exact_dedup.drop_equal_texts, {1, 2, 3, 4}), (near_dedup.drop_near_duplicates, {0, 1, 2, 3}),
    (repeated_passages.drop_repeated_passages, {0, 1, 2, 3, 4}),
    (lambda d: toxicity.drop_toxic(d, d.selectExpr("doc_id", "0 AS toxic")), {0, 1, 2, 3, 4})])
def test_further_columns_come_back_unchanged(docs, stage, left):
    result = stage(docs)
    assert result.columns == docs.columns
    assert {r[0]: tuple(r)[2:] for r in result.collect()} == {i: tuple(f"{n} {i}" for n in NAMES) for i in left}


def test_a_long_text_is_searched_in_parts(spark, monkeypatch):
    """A passage that crosses the parts' border is found there and in a later text."""
    monkeypatch.setattr(repeated_passages, "BLOCK", 300)
    long = "".join(f"{i:x}-" for i in range(1000))
    rows = [(1, long), (2, "new " + long[500:750]), (3, long[:2000] + "!")]
    result = repeated_passages.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in result.collect()} == {1: 0, 2: 250, 3: 2000}
