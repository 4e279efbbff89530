"""The stages of the corpus pipeline, one by one and together, and the tokens against the library.

All texts and labels are made up for these tests.
"""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import bpe
from ledgerlens.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies string"
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def sentence(draw, n=40):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


def table(spark, texts):
    rows = [(i, text, "en", f"s{(i or 0) % 2}", len(text or ""), "x") for i, text in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def folder(spark):
    """Documents of which every fifth is labelled toxic and has a word of its own."""
    draw = random.Random(1)
    texts = [(i, sentence(draw) + (" dreadful" if i % 5 == 0 else "")) for i in range(300)]
    texts += [(300, texts[1][1]), (301, texts[2][1] + " end"), (302, None), (303, "")]
    out = new_run_dir(spark, "pipeline_test")
    table(spark, texts).write.parquet(f"{out}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{out}/labels.parquet")
    return out


def test_toxic_documents_go_and_others_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(304) if i % 5 or i >= 300]


def test_one_document_of_each_group_stays(spark):
    text = sentence(random.Random(2), 400)
    texts = [(5, text), (3, text + " end"), (3, text + " end"), (7, "something else"), (None, "no id"), (None, "no id"), (None, "another one")]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), "")
    assert sorted((r.doc_id or 0, r.text[:9]) for r in kept.collect()) == [(0, "another o"), (0, "no id"), (3, text[:9]), (7, "something")]


def test_mix_repeats_whole_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.unionAll(docs)).isEmpty()
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    # Of twice 150 % of one half, the first source's weight asks for three quarters and the second takes the rest.
    assert words["s0"] > 1.5 * words["s1"]


@needs_tokenizer
def test_tokens_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    draw = random.Random(3)
    parts = ["the", " of", "  ", "\n", "\t", " ", "é", "ß", "中文", "한국", "𝄞", "'s", "1234", "!?", "<|endoftext|>", "́", "word", "\r\n"]
    texts = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))) for i in range(2000)] + [(2000, None)]
    found = {r.doc_id: r for r in bpe.encode_texts(table(spark, texts)).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(found[i].token_ids)).cast("I")) == ids, text
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


@needs_tokenizer
def test_all_stages_together(spark, folder):
    result = corpus_pipeline.run(spark, folder).collect()
    seen = Counter(r.doc_id for r in result)
    assert all(r.round_trip for r in result) and max(seen.values()) <= 2
    assert not [i for i in seen if i % 5 == 0 and i < 300] and 300 not in seen


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources])
def test_empty_tables_stay_empty(spark, stage):
    assert stage(spark, table(spark, []), "").isEmpty()
