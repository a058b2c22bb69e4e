"""Every stage of the corpus pipeline on small rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA).repartition(3)


def left(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


@pytest.fixture
def root(spark, tmp_path):
    """Folder with a benchmark of one item, and labels of 400 documents."""
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)],
                          "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_toxic_documents_go(spark, root):
    rows = [(i, prose(i, 40) + (" you stupid idiot moron" if i % 4 == 0 else ""), "a")
            for i in range(400)] + [(None, None, None), (500, "", "a")]
    kept = left(corpus_pipeline.drop_toxic(spark, documents(spark, rows), root))
    assert kept == sorted(((i, t) for i, t, _ in rows if i is None or i % 4 or not t), key=repr)


def test_lines_that_sites_share_go(spark, root):
    shared = prose(1, 60)
    rows = [(1, f"{shared}\n{prose(2, 20)}", "a"), (2, f"{shared}\n{prose(3, 20)}", "b"),
            (3, shared, "c"), (None, None, None), (5, "", "a")]
    kept = corpus_pipeline.drop_shared_lines(spark, documents(spark, rows), root)
    assert left(kept) == sorted([(1, rows[0][1]), (2, prose(3, 20)), (None, None), (5, "")], key=repr)
    assert all(r.n_chars == len(r.text) for r in kept.collect() if r.text)


def test_one_row_of_each_group_stays(spark, root):
    text, lone = prose(1, 200), prose(2, 200)
    rows = [(7, text, "a"), (3, text + " end", "a"), (None, text, "a"), (3, text + " end", "a"),
            (None, lone, "a"), (None, lone, "b"), (8, prose(3, 50), "a"), (9, None, "a"), (9, "", "a")]
    kept = left(corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), root))
    assert kept == sorted([(3, text + " end"), (None, lone), (8, prose(3, 50)), (9, None), (9, "")],
                          key=repr)


def test_rows_with_benchmark_passages_go(spark, root):
    item = prose(50, 30)
    rows = [(1, f"{prose(1, 9)} {item}", "a"), (1, prose(2, 40), "a"), (None, item, "a"),
            (None, prose(3, 40), "a"), (4, None, "a"), (5, "", "a")]
    kept = left(corpus_pipeline.drop_contaminated(spark, documents(spark, rows), root))
    assert kept == sorted([(1, prose(2, 40)), (None, prose(3, 40)), (4, None), (5, "")], key=repr)


def test_all_documents_are_packed(spark, root):
    rows = [(1, prose(1, 900), "a"), (2, None, "a"), (3, "", "a"), (4, prose(2, 90), "a")]
    pieces = corpus_pipeline.pack_sequences(spark, documents(spark, rows), root).collect()
    assert {p.doc_id for p in pieces} == {1, 2, 3, 4}
    assert len({p.sequence_id for p in pieces}) == -(-sum(p.length for p in pieces) // 1024)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_an_empty_table_stays_empty(spark, root, name, stage):
    assert stage(spark, documents(spark, [(1, "x", "a")]).where("false"), root).isEmpty()
