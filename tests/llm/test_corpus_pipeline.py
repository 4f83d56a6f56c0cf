"""Every stage of the corpus pipeline on small made-up tables, odd rows included."""

import numpy as np
import pytest

import corpus_pipeline
from changeflow.llm.byte_bpe import encoder, multilingual_ranks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start, n):
    return " ".join(f"word{i}" for i in range(start, start + n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)


def texts(frame):
    return sorted(((str(r.doc_id), r.text) for r in frame.collect()), key=lambda x: (x[0], x[1] or ""))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ratings of made-up documents: good prose, and junk that repeats one word."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, words(i, 40) if i % 2 else "junk spam " * 20, "web") for i in range(80)]
    table(spark, rows + [(900, None, None), (901, "", "web")]).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, 1 - i % 2) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_poor_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, folder).collect()}
    assert {i for i in range(80) if i % 2} <= kept and not {i for i in range(80) if i % 2 == 0} & kept


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(3, words(0, 90), "a"), (7, words(0, 90), "a"), (7, words(500, 90), "b"), (9, words(900, 90), "c"),
            (9, words(900, 90), "c"), (None, words(0, 90), "a"), (None, words(2000, 90), None), (4, None, "a"), (5, "", "a")]
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, table(spark, rows), "")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert texts(found) == sorted([("3", words(0, 90)), ("7", words(500, 90)), ("9", words(900, 90)), ("None", words(2000, 90)), ("4", None)],
                                  key=lambda x: (x[0], x[1] or ""))


def test_repeated_passages_are_cut(spark):
    rows = [(1, words(0, 60), "a"), (2, "start " + words(0, 60) + " end", "a"), (3, None, "a")]
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, table(spark, rows), "").collect()}
    assert found[1].text == words(0, 60) and found[2].text.split() == ["start", "end"] and found[3].text is None
    assert found[2].n_chars == len(found[2].text)


def test_copies_are_told_apart_by_epoch(spark):
    rows = [(i, words(i, 30), "large") for i in range(60)] + [(100 + i, words(i, 30), "small") for i in range(3)] + [(7, None, None)]
    mixed = corpus_pipeline.mix_sources(spark, table(spark, rows), "")
    drawn = texts(mixed)
    assert {i for i, _ in drawn} == {str(i) for i, _, _ in rows} and len(drawn) > len(rows)
    found = corpus_pipeline.tokenise(spark, mixed, "").collect()
    assert len(found) == len(drawn) == len({(r.doc_id, r.n_tokens, r.epoch) for r in found}) == len({r.place for r in found})
    ranks = encoder(multilingual_ranks())
    assert sorted((str(r.doc_id), ranks.decode(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == sorted((i, t or "") for i, t in drawn)


def test_all_stages_on_whole_and_empty_tables(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() >= 30
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
