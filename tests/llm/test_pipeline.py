"""Stages of the corpus pipeline on tables without labels or unique ids."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_labels_stay(spark, documents):
    docs = documents(["hello there", None, "12 -- !", "guten Tag"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 3]


def test_one_row_of_each_near_duplicate_group_stays(spark, documents):
    texts = {name: " ".join(f"{name}{k}" for k in range(60)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (7, "a"), (None, "b"), (None, "b"), (None, "c"), (5, "c"), (None, "d"), (1, "d")]
    docs = documents([texts[name] for _, name in rows], [i for i, _ in rows])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", 1), ("b", None), ("c", 5), ("d", 1)]


def test_columns_may_have_any_names(spark, documents):
    names = ["copies", "row_key", "row", "id", "component_id", "first", "n_removed", "part", "tokens"]
    docs = documents(["one text here", "one text here", "something else"]).withColumns({name: F.lit(name) for name in names})
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert set(names) <= set(docs.columns)
        assert all(r[name] == name for r in docs.collect() for name in names)
    assert {r.doc_id for r in corpus_pipeline.pack_into_sequences(spark, docs, "").collect()} == {0, 2}


def test_passages_of_earlier_documents_go(spark, documents):
    passage = " ".join(f"w{k}" for k in range(20))
    docs = documents([None, f"start {passage}", f"{passage} end", passage, "", passage], [0, 1, 2, 3, 4, None])
    docs = docs.withColumn("n_chars", F.length("text"))
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {k: t and t.strip() for k, (t, _) in left.items()} == {0: None, 1: f"start {passage}", 2: "end", 4: ""}
    assert left[2][1] == len(left[2][0])


def test_all_stages_follow_each_other(spark, documents, scratch):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abc"]
    docs = documents([texts[0], texts[0], texts[1], f"{texts[2]} {texts[1]}", None, "12 -- !"]).drop("print", "size")
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == {0, 2, 3}
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
