"""Every stage of the corpus pipeline on invented documents: each row is judged by its own text."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(80))
PASSAGE = "the quick answer to this question is that seventeen green boats left the northern harbour before dawn today"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", 1) for i, t, lang in rows], SCHEMA).repartition(2)


def kept(result) -> Counter:
    return Counter((r.doc_id, r.text) for r in result.collect())


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_a_letter_have_no_language(spark, lang):
    docs = table(spark, [(1, "some words", lang), (2, None, lang), (3, "12 + 3", lang), (4, "", None), (None, "more words", None)])
    result = corpus_pipeline.language(spark, docs, "")
    assert result.columns == docs.columns
    assert kept(result) == Counter([(1, "some words"), (None, "more words")])
    assert {r.lang for r in result.collect()} == {lang}


def test_one_of_each_group_stays_and_ids_do_not_matter(spark):
    near = LONG.replace("word40", "other")
    docs = table(spark, [(1, LONG, None), (1, "another text", None), (2, near, None), (None, LONG, None), (3, None, None), (3, None, None), (1, "another text", None)])
    found = kept(corpus_pipeline.one_of_each_group(spark, docs, ""))
    assert sum(n for (_, text), n in found.items() if text in (LONG, near)) == 1
    assert found[1, "another text"] == 1 and found[3, None] == 1 and found.total() == 3


def test_a_benchmark_passage_takes_only_its_own_row_along(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"{LONG} {PASSAGE} {LONG}"
    docs = table(spark, [(1, leak, None), (1, LONG, None), (None, leak, None), (None, "clean", None)])
    assert kept(corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))) == Counter([(1, LONG), (None, "clean")])


def test_all_stages_in_a_row(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table(spark, [(1, LONG, None), (2, LONG, None), (3, PASSAGE, None), (4, "mail to ann@example.org", None), (5, "-", None)]).write.parquet(
        str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({p.doc_id for p in pieces}) == 2 and 4 in {p.doc_id for p in pieces}
