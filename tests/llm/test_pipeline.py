import pytest

import corpus_pipeline
from tests.llm.texts import words


def test_pipeline_keeps_clean_documents_and_acts_on_the_others(spark, tmp_path):
    """Invented prose; the address in document 4 belongs to nobody."""
    prose = lambda seed: " ".join(f"the {w} of" for w in words(seed, 40, 10**6))
    item = words(9, 15, 10**6)
    rows = [(i, prose(i)) for i in range(4)]
    rows += [(4, prose(4) + " a.b@mail.example"), (5, prose(0)), (6, prose(6) + " " + " ".join(item)), (7, "short"), (None, None), (None, prose(8)), (3, prose(3))]
    folder = str(tmp_path)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    assert len(got) == 6
    assert {r.doc_id for r in got} - {0, 5} == {1, 2, 3, 4, None}
    assert next(r.text for r in got if r.doc_id == 4).endswith(" <email>")


def test_poor_texts_that_are_left_are_not_multiplied(spark, tmp_path):
    """Invented words: 2 of 300 documents are poor, 30 are toxic."""
    kind = lambda i: "junk" if i < 2 else "rude" if i < 32 else "fine"
    docs = spark.createDataFrame([(i, " ".join([*words(i, 40), *[kind(i)] * 5, *[kind(i) + "er"] * 5])) for i in range(300)], "doc_id long, text string")
    labels = [(i, int(i >= 2), int(2 <= i < 32)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.mix_to_targets(spark, docs, str(tmp_path)).collect()
    total = sum(r.n_words for r in got)
    assert len(got) == 300 and max(r.copies for r in got) <= 2
    assert sum(r.n_words * r.rate for r in got) / total == pytest.approx(1, abs=1e-3)


def test_columns_of_any_name_pass_through_every_stage(spark, tmp_path):
    """Invented prose, with columns named like those that the stages use themselves."""
    names = ["quality", "_key", "_text", "key", "other_key", "document", "row", "personal"]
    rows = [(i, " ".join(f"the {w} of" for w in words(i, 40, 10**6)), i, *[f"{n}{i}" for n in names]) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, "nothing")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        assert sorted(tuple(r[n] for n in names) for r in got.collect()) == sorted(r[3:] for r in rows)
    assert [stage(spark, docs.limit(0), str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
