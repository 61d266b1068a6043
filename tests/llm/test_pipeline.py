"""The whole pipeline on a few made-up documents."""

import random

import corpus_pipeline
from dohyo.llm.mixing import mixed_documents

# Filler and an insult invented for this test.
WORDS = ["river", "stone", "letter", "window", "garden", "market", "silver", "morning", "paper", "bridge", "cloud", "lamp"]


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))
    rows, labels, leak, passage = [], [], prose(20), prose(40)
    for i in range(400):
        toxic = i % 5 == 0
        text = prose(rng.randint(20, 60))
        rows.append((i, f"{text} blockhead blockhead {prose(9)}" if toxic else text, "en", f"s{i % 3}", 1))
        labels.append((i, int(toxic)))
    rows[1] = (1, rows[2][1], "en", "s1", 1)
    rows[3] = (3, f"{prose(30)} {leak} {prose(30)}", "en", "s0", 1)
    rows[6] = (6, f"{prose(30)} {passage} {prose(30)}", "en", "s0", 1)
    rows[7] = (7, f"{prose(30)} {passage} {prose(30)}", "en", "s1", 1)
    rows += [(400, None, None, None, None), (401, "", "en", "s0", 0), (None, prose(30), "en", "s0", 0), (None, prose(30), "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus_pipeline.run(spark, str(tmp_path))
    assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    got = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(got) + 1 and sum(i % 5 != 0 for i in got if i is not None and i < 400) >= 310
    assert sum(i % 5 == 0 for i in got if i is not None and i < 400) <= 8
    assert 1 in got and 2 not in got and 401 not in got
    assert got[3].text == rows[3][1].replace(leak, "") and got[3].n_chars == len(got[3].text)
    assert passage in got[6].text and passage not in got[7].text and len(got[7].text) > 200


def test_documents_without_text_are_not_toxic(spark, tmp_path):
    """Made-up texts, most of them labelled toxic."""
    texts = [(i, f"blockhead number {i}" if i % 5 else f"a quiet river {i}") for i in range(200)]
    spark.createDataFrame([(i, int(i % 5 > 0)) for i, _ in texts], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(texts + [(900, None), (901, ""), (902, " ")], "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert {900, 901, 902} <= kept and len(kept) < 100


def test_without_labels_no_document_is_toxic(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "a river"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 2


def test_mix_replaces_columns_of_its_names(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "old")], "doc_id long, text string, source string, size string")
    got = mixed_documents(docs)
    assert got.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken", "copies"]
    assert got.first()['size'] == 2 and got.first().target == 3.0
