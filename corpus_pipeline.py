"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus
tables. All stages but the last return rows of ``docs`` with every column unchanged, including any
extra columns. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.batches import limit_batch_size
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.language import LanguageProfiles, drop_unidentified
from starmart.llm.mixing import resample
from starmart.llm.pieces import PieceTokenizer, encode_texts
from starmart.llm.queries import fit_mixture, read_table
from starmart.llm.tables import self_cleaning

# By the last stage the executor heap is at its maximum size, leaving little memory for Python.
_WORD_CACHE_MAX_BYTES = 24_000_000


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the corpus's labelled languages.

    A document's own ``lang`` may be null. Duplicate rows are preserved.
    """
    docs = limit_batch_size(docs)
    return drop_unidentified(docs, LanguageProfiles.fit(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the smallest ``doc_id``.

    Null text is treated as empty. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of near-duplicate documents.

    Documents are linked at a Jaccard similarity threshold of 0.8 on 5-word shingles. Texts without
    words are all kept. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_near_duplicates(limit_batch_size(docs), shingle_words=5, threshold=0.8)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each domain has its target share of the words.

    The total word count is roughly preserved, and texts without words are dropped. Domains are
    learned from the documents rated in the ``labels`` table; if none are rated, every text with
    words is kept once.
    """
    docs = limit_batch_size(docs)
    return resample(
        docs, fit_mixture(docs, read_table(docs.sparkSession, sf_dir, "labels"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Null is treated as empty."""
    tokenizer = PieceTokenizer.load(cache_bytes=_WORD_CACHE_MAX_BYTES)
    encoded = encode_texts(limit_batch_size(docs), tokenizer)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", "lossless")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_targets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output."""

    @self_cleaning
    def run_stages(docs: DataFrame, stages: list) -> DataFrame:
        # Recursing lets each stage's output be deleted once the next stage has written its own.
        *upstream, (_, stage) = stages
        return stage(spark, run_stages(docs, upstream) if upstream else docs, sf_dir)

    return run_stages(read_table(spark, sf_dir, "documents"), STAGES)
