import random
from pathlib import Path

import pytest

import corpus_pipeline
from starmart.llm.batches import map_batches
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    generate_words,
)

STAGES = dict(corpus_pipeline.STAGES)

EDGE_CASE_RETAINED_IDS = {
    "language_id": [4, 4, 5, 6, 6, 7, 8, None],
    "exact_dedup": [-9, 1, 3, 4, 6, 7, 8],
    "near_dedup": [-9, 1, 2, 3, 4, 6, 7],
    "mixing": [-9, 4, 4, 5, 6, 6, 7, 8, None],
}


@pytest.fixture
def data_dir(spark, tmp_path):
    """Create a data directory with a small labels table that has no low-quality or toxic labels."""
    rows = [(4, 1, 0), (4, 1, 0), (6, None, None), (None, 1, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    labels_df.coalesce(1).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_drops_duplicate_and_invalid_documents_and_keeps_clean_ones(spark, data_dir):
    rng = random.Random(1)
    clean_docs = [generate_words(rng, 200) for _ in range(20)]
    texts = [" ".join(words) for words in clean_docs]
    texts += [
        "\n".join(clean_docs[0]),
        " ".join(apply_random_edits(rng, clean_docs[1], 2)),
        "12 34",
        None,
        "日本語",
    ]
    docs_df = documents(spark, texts, ["aa"] * 24 + [None])
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(range(20))
    assert all(row.lossless and row.ids[0] == 1 and row.ids[-1] == 2 for row in rows)
    assert len(set(checkpoint_dir.glob("table-*")) - tables_before) == 1


@pytest.mark.parametrize("stage", EDGE_CASE_RETAINED_IDS)
def test_stage_preserves_columns_of_edge_case_rows(spark, odd_docs, data_dir, stage):
    result_df = STAGES[stage](spark, odd_docs, data_dir)
    rows = result_df.collect()
    assert result_df.dtypes == odd_docs.dtypes
    assert (
        sorted((row.doc_id for row in rows), key=str) == EDGE_CASE_RETAINED_IDS[stage]
    )
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"mine"}


def test_tokenizes_all_edge_case_rows(spark, odd_docs, data_dir):
    assert (
        len(STAGES["tokenize"](spark, odd_docs, data_dir).collect()) == odd_docs.count()
    )


def test_handles_empty_corpus(spark, no_docs, data_dir):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_arrow_batches_are_limited_to_about_one_megabyte(spark, data_dir):
    original_conf = spark.conf.getAll
    docs_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id",
        "repeat(concat('word ', id), 12000) AS text",
        "string(null) AS lang",
    )
    result_df = STAGES["language_id"](spark, docs_df, data_dir)
    sizes = map_batches(
        result_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    sizes = [row.size for row in sizes.collect()]
    assert sum(sizes) > 15_000_000 and max(sizes) < 1_500_000
    assert spark.conf.getAll == original_conf
