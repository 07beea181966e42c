"""The whole pipeline over a small table with one planted case for each stage."""

from __future__ import annotations

import corpus_pipeline


def prose(seed, n=80):
    return " ".join(f"{chr(97 + (seed * 11 + k * k) % 26)}{chr(97 + (seed + k) % 26)}{seed}w{k % 53}" for k in range(n))


def test_each_stage_takes_its_case_out(spark, tmp_path):
    root, passage, item = str(tmp_path), prose(900, 60), prose(901, 40)
    near = prose(7).split()
    near[40] = "changed"
    # Made-up documents: clean ones, junk, a copied passage, a near copy, benchmark text, and odd rows.
    rows = [(i, prose(i), "en", "s", 1) for i in range(10)]
    rows += [(20, "junk " * 50, "en", "s", 1), (21, f"{prose(21)}\n{passage}", "en", "s", 1), (22, f"{prose(22)}\n{passage}", "en", "s", 1),
             (23, " ".join(near), "en", "s", 1), (24, f"{prose(24, 20)} {item}", "en", "s", 1), (25, None, None, None, None), (3, prose(3), "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")

    docs = spark.read.parquet(f"{root}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, columns = {r.doc_id for r in docs.collect()}, docs.dtypes
        docs = stage(spark, docs, root)
        assert docs.dtypes == columns
        gone.append(before - {r.doc_id for r in docs.collect()})
    assert gone == [{20, 25}, {23}, set(), {24}]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts == {**{i: prose(i) for i in range(10)}, 21: rows[11][1], 22: prose(22)}
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(texts)
