import collections
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, score string, removed_lines string, _row string, row string"


def test_mix_repeats_each_row_by_itself(spark):
    """One source is taken one and a half times, also where ids are null or repeated."""
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"text number {i}", "web") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = collections.Counter((r.doc_id, r.text, r.source) for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert set(got) == set(rows)
    assert set(got.values()) <= {1, 2} and sum(got.values()) == 90


@pytest.fixture(scope="module")
def documents():
    """Made-up documents whose extra columns bear the names that stages use inside."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) + "." for _ in range(30)]
    texts += [texts[0], texts[1] + " more", None, "", "short"]
    rows = [(i, t, "web" if i % 2 else None) for i, t in enumerate(texts)] + [(5, texts[5], "web"), (None, texts[6], "web"), (None, None, None)]
    return [(*r, len(r[1] or ""), f"s{i}", f"l{i}", f"_{i}", f"r{i}") for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def data_dir(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_stages_leave_other_columns_alone(spark, documents, data_dir, name, stage):
    docs = spark.createDataFrame(documents, SCHEMA)
    got = stage(spark, docs, data_dir)
    assert got.schema.simpleString() == docs.schema.simpleString()
    rows = got.collect()
    extras = {d[4:] for d in documents}
    assert {tuple(r)[4:] for r in rows} <= extras
    kept = collections.Counter(r.score for r in rows)
    if name == "quality classifier":  # one label only: nothing is told apart
        assert len(rows) == len(documents)
    elif name == "line dedup":
        assert "s30" not in kept and "s35" in kept and next(r.text for r in rows if r.score == "s31") == "more"
        assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    elif name == "MinHash near-dedup":  # of each text one row, those without an id included
        assert all(sum(kept[f"s{i}"] for i in group) == 1 for group in [(0, 30), (1, 31), (5, 35), (6, 36)])
        assert {"s32", "s33", "s34", "s37"} <= set(kept) and set(kept.values()) == {1}
    else:
        assert set(kept.values()) <= {1, 2} and not {"s32", "s33", "s37"} & set(kept)
    assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_whole_pipeline(spark, documents, data_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert {p.doc_id for p in pieces} <= {d[0] for d in documents} and len(pieces) > 30
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
