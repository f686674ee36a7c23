"""Every stage works on what the one before it kept."""

import os
import random

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= size
        size = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == size


def test_rows_with_missing_or_repeated_ids_are_documents(spark):
    # made-up texts: two share an id, two without an id are copies, one without an id repeats a passage
    pick = random.Random(6)
    write = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    one, two, copy, passage = write(900), write(900), write(900), write(200)
    three, four = write(500) + passage, write(600) + passage
    rows = [(1, one), (1, two), (None, copy), (None, copy), (2, three), (None, four)]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id bigint, text string, n_chars bigint")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").checkpoint()
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, copy, three, four])
    cut = corpus_pipeline.remove_repeated_passages(spark, kept, "").collect()
    assert sorted(r.text for r in cut) == sorted([one, two, copy, three, four[:600]])
