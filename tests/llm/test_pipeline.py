"""The corpus pipeline from documents to tokens."""

import os

import corpus_pipeline
from wickline.llm import pieces
from wickline.llm.common import read
from wickline.llm.queries import read_model


def test_documents_become_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, folder, "documents")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns[: len(docs.columns)] == docs.columns
    got = pieces.decode(tokens, read_model()).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 0.5 * len(texts) < got.doc_id.nunique() <= len(texts) and set(got.doc_id) <= set(texts)
    # A mixed document comes three times at most, each time with the same text.
    assert got.groupby("doc_id").size().max() <= 3 and got.groupby("doc_id").text.nunique().max() == 1
    assert (got.decoded == got.text).all()
    assert all(set(r.text.split()) <= set(texts[r.doc_id].split()) for r in got.itertuples())
