"""The corpus pipeline on rows with repeated keys, odd columns and without any.  All texts are made up."""

import corpus_pipeline
import pytest

KEY = "AKIA" + "QWERTZUIOP12"
STORY = "The river rose again last night and the lower town was under water by morning, as the old people had said it would be."
OTHER = "A small museum near the harbour shows how nets were made, mended and dyed before machines took over that work."


@pytest.fixture
def folder(spark, scratch_dir):
    """Labels without a row, so that nothing but plain rules can reject a text."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def stages(spark, docs, folder):
    """What each stage keeps of the one before, by its name."""
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = kept[name] = stage(spark, docs, folder).persist()
    return kept


def test_each_stage_keeps_rows_and_columns(spark, folder):
    rows = [(5, STORY, "a"), (5, f"{OTHER} Its {KEY} opens it.", "a"), (1, STORY, "b"), (1, STORY, "b"), (None, OTHER.lower()[::-1], None)]
    names = ["row", "copies", "time", "clean", "quality", "_row", "_each", "id", "size", "component"]
    docs = spark.createDataFrame([(*r, *range(len(names))) for r in rows], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    kept = stages(spark, docs, folder)
    for name in list(kept)[:-1]:
        assert kept[name].columns == docs.columns, name
        assert all(tuple(r)[3:] == tuple(range(len(names))) for r in kept[name].collect()), name
    texts = lambda name: sorted((str(r.doc_id), r.text) for r in kept[name].collect())
    assert len(texts("reject bad documents")) == 5
    assert texts("drop near-duplicates") == sorted([("1", STORY), ("5", rows[1][1]), ("None", rows[4][1])])
    assert ("5", f"{OTHER} Its [secret] opens it.") in texts("remove secrets") and len(texts("remove secrets")) == 3
    assert {t for _, t in texts("mix sources")} <= {t for _, t in texts("remove secrets")}
    packed = kept["pack sequences"].collect()
    assert sum(r.start == 0 for r in packed) == len(texts("mix sources"))


def test_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert [df.count() for df in stages(spark, docs, folder).values()] == [0] * 5
