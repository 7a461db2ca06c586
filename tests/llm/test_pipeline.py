"""The stages of corpus preparation one after the other, from documents to token ids."""

from __future__ import annotations

import random

import sentencepiece

import corpus_pipeline
from rivulet.llm import pieces


def test_prepared_documents_are_clean_and_whole(spark, tmp_path):
    rng = random.Random(6)
    words = "ash birch cedar elm fir hazel larch maple oak pine rowan willow".split()
    texts = {i: " ".join(rng.choices(words, k=150)) + "." for i in range(30)}
    texts |= {30: texts[0], 31: texts[1] + " Oak.", 32: "too short", 33: None, 34: "again and again " * 90}
    texts[5] += " password = hunter2hunter2"  # made up for the test
    rows = [(i, t, "en", "abc"[i % 3], len(t or ""), f"note {i}") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _copy string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    decoded = {r.doc_id: model.decode(list(r.ids)) for r in found}
    assert decoded.keys() <= set(range(30)) and len(decoded) >= 20 and len(found) > 30
    assert all(text == texts[i] for i, text in decoded.items() if i != 5)
    assert decoded.get(5, "[assign]").count("[assign]") == 1 and "hunter2" not in decoded.get(5, "")


def test_no_documents_give_no_tokens(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
