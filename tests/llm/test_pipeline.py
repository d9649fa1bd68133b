"""The corpus pipeline over whole tables with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["ids", "row", "text_", "kept", "n_words", "size", "tag", "digest", "taken", "number"]


def write(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")


def test_all_stages_with_clashing_columns_and_nulls(spark, corpus, scratch):
    # Made-up texts: distinct documents, exact and near copies, and rows without a text or an id.
    text = lambda k, n=120: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(i, text(i)) for i in range(6)] + [(10, text(0)), (11, text(1, 119)), (12, None), (13, ""), (None, text(9))]
    docs = corpus(rows, source=lambda i: None if i in (3, None) else "web").withColumns({n: F.lit("mine") for n in NAMES})
    write(docs, scratch)
    out = corpus_pipeline.run(spark, scratch)
    assert set(NAMES) - {"ids"} < set(out.columns) and out.columns.count("ids") == 1
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert kept <= {None, 0, 1, 2, 3, 4, 5, 10, 11} and len(kept & {0, 10}) < 2 and len(kept & {1, 11}) < 2
    assert out.where("size(ids) = 0").isEmpty()


def test_no_documents(spark, corpus, scratch):
    write(corpus([]), scratch)
    assert corpus_pipeline.run(spark, scratch).isEmpty()
