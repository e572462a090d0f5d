"""Stages of the corpus pipeline on small rows made up for the tests."""

import os
import random
from collections import Counter
from urllib.parse import unquote, urlparse

import pytest

import corpus_pipeline
from logbeam.sources.workspace import stored_table


def test_one_row_stays_of_each_group(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "green", "blue")]
    rows = [(1, texts[0])] * 20 + [(2, texts[0])] + [(3, texts[1])] * 2 + [(None, texts[1])] + [(None, texts[2])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, texts[0]), (3, texts[1]), (None, texts[2])])


def corpus(spark):
    """Documents in two languages, some without label, with copies and shared passages; made up for the tests."""
    rng = random.Random(2)
    words = {"en": "the house stands on green hills near water and wood".split(),
             "fi": "talo seisoo vihreällä mäellä lähellä vettä ja metsää tänään".split()}
    rows = []
    for i in range(120):
        lang = ("en", "fi")[i % 3 == 0]
        text = " ".join(rng.choices(words[lang], k=60 + i))
        rows.append((i, text, None if i % 10 == 9 else lang, f"src{i % 2}", len(text)))
    rows += [(200 + i, rows[5][1], "en", "src0", rows[5][4]) for i in range(4)]
    rows += [(300, None, "en", "src0", 0), (301, " 12 34 ", None, "src1", 7), (302, "", "fi", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)


def test_texts_kept_between_steps_take_less_disk_than_a_plain_copy(spark, tmp_path):
    docs = corpus(spark).coalesce(1)
    docs.write.parquet(f"{tmp_path}/plain")
    plain, kept = (sum(os.path.getsize(unquote(urlparse(file).path)) for file in table.inputFiles())
                   for table in (spark.read.parquet(f"{tmp_path}/plain"), stored_table(spark, "texts", docs)))
    assert kept < 0.85 * plain


def test_documents_without_language_go_and_others_get_a_label(spark):
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, corpus(spark), "").collect()}
    assert set(kept) == {*range(120), *range(200, 204)}
    assert all(lang == ("en", "fi")[i % 3 == 0] for i, lang in kept.items() if i < 120)


def test_repeats_are_cut_and_the_rest_stays_as_it_was(spark):
    shared = "Passage that two documents share, é and \N{REPLACEMENT CHARACTER} included, and that is long enough"
    rows = [(1, f"First. {shared}"), (2, f"Own \N{REPLACEMENT CHARACTER} text é. {shared}"), (3, shared), (4, "short")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], corpus(spark).schema)
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.unrepeated_text(spark, docs, "").collect()}
    own = "Own \N{REPLACEMENT CHARACTER} text é"
    assert kept == {1: (rows[0][1], len(rows[0][1])), 2: (own, len(own)), 4: ("short", 5)}


def test_the_mix_takes_half_as_much_again(spark):
    docs = corpus(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    size, taken = Counter(), Counter()
    for doc_id, text in texts.items():
        size[doc_id] = len(text.split())
    for row in corpus_pipeline.mixed_sources(spark, docs, "").collect():
        assert row.text in texts[row.doc_id] and row.n_chars == len(row.text)
        taken[row.doc_id] += len(row.text.split())
    assert all(n <= 2 * size[doc_id] for doc_id, n in taken.items())
    assert taken.total() == pytest.approx(1.5 * size.total(), abs=200)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_a_whole_run(spark, tmp_path):
    corpus(spark).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = Counter()
    for piece in pieces:
        held[piece.sequence_id] += piece.length
    assert max(held.values()) <= 4096
    kept = {piece.doc_id for piece in pieces}
    assert kept and kept <= set(range(120)), "copies and texts without words are gone"


@pytest.mark.parametrize("stage, steps", [(corpus_pipeline.known_language, 1), (corpus_pipeline.unrepeated_text, 1)])
def test_filters_on_results_do_not_compute_them_again(spark, capsys, stage, steps):
    docs = spark.createDataFrame([(1, "The sea is deep.", "en", "a", 16), (2, "The sea", None, "a", 7)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stage(spark, docs, "").explain("simple")
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == steps
