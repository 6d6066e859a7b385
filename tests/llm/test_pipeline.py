"""Tests that the packed tokens reflect every pipeline stage. The documents, credential and chat turn are synthetic."""

import runpy
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, unpack_ids
from tests.support import rows
from trialweave import cli
from trialweave.llm import queries
from trialweave.llm.decontamination import GAP_MARKER
from trialweave.llm.tokenizing import resolve_tokenizer_path


def text(seed, n_words=150):
    return prose(seed, n_words, letters="aeionrst")


BENCHMARK_ITEM = text("item", 20)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def with_metadata(docs):
    return docs.withColumns(
        {
            "lang": F.when(F.col("doc_id") != 8, "xx"),
            "n_chars": F.length("text").cast("long"),
        }
    )


def test_pipeline_packs_exactly_the_text_that_passes_all_stages(spark, folder):
    records = [
        (1, text(1)),
        (2, text(1)),
        (3, f"{text(1)} ending"),
        (4, f"{text(4)} {BENCHMARK_ITEM}"),
        (5, BENCHMARK_ITEM),
        (6, f"{text(6)} password: hunter22"),
        (7, None),
        (8, prose(8, 150, letters="абвгде")),
        (9, text(9, 9000)),
    ]
    with_metadata(documents(spark, records)).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed = defaultdict(list)
    for row in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        packed[row.doc_id] += unpack_ids(row.token_ids)
    expected = {
        1: text(1),
        4: f"{text(4)} {GAP_MARKER}",
        6: f"{text(6)} password: [REDACTED]",
        9: text(9, 9000),
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    assert packed == {
        doc_id: [*tokenizer.encode(doc).ids, queries.PACKING_END_ID]
        for doc_id, doc in expected.items()
    }


@pytest.mark.parametrize(
    "stage",
    [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES[:-1]],
)
def test_filter_stage_preserves_schema_and_clean_rows(spark, folder, stage):
    docs = with_metadata(documents(spark, [(1, text(1)), *EDGE_CASE_ROWS]))
    filtered = stage(spark, docs, folder)
    assert filtered.dtypes == docs.dtypes
    assert rows(docs.filter("doc_id = 1")) <= rows(filtered) <= rows(docs)


def test_n_chars_is_recomputed_for_edited_text(spark, folder):
    docs = with_metadata(documents(spark, [(1, f"{text(1)} {BENCHMARK_ITEM}")]))
    assert corpus_pipeline.remove_benchmark_text(
        spark, docs, folder
    ).first().n_chars == len(f"{text(1)} {GAP_MARKER}")


def test_empty_corpus_returns_no_rows(spark, folder):
    with_metadata(documents(spark, [])).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_cli_runs_job_and_saves_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    turns = spark.createDataFrame(
        [(1, 0, "assistant", "hi")], "conv_id long, turn long, role string, text string"
    )
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "format_conversations",
            "--input",
            str(tmp_path),
            "--save",
            f"{tmp_path}/out",
        ],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("trialweave.llm", run_name="__main__")
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().text
        == "<|im_start|>assistant\nhi<|im_end|>\n"
    )
