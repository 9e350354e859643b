"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains each table in ``TABLES`` as ``NAME.parquet``.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import Columns
from starmart.llm.embeddings import near_duplicate_vectors
from starmart.llm.exact_dedup import collapse_whitespace, mark_exact_duplicates
from starmart.llm.jaccard import near_duplicate_groups
from starmart.llm.kneser_ney import KneserNeyModel
from starmart.llm.language import LanguageProfiles, identify_languages
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import (
    DomainClassifier,
    Mixture,
    add_sampling_rates,
    temperature_targets,
)
from starmart.llm.pieces import PieceTokenizer, round_trip
from starmart.llm.quality import classify_quality
from starmart.llm.tables import join_labels
from starmart.llm.toxicity import ToxicityModel, score_toxicity
from starmart.llm.wrappers import extract_main_text
from starmart.sources.files import read_parquet

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
}

LOW_QUALITY = "low quality"

# Cap low-quality text at 5% of the mixture and upsample low-resource languages.
MIXTURE_TARGETS = temperature_targets(0.7, {LOW_QUALITY: 0.05})

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns listed in ``TABLES``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet").select(*TABLES[name])


def fit_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit ``MIXTURE_TARGETS`` with a high-quality domain per language and one low-quality domain."""
    quality_labels = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    labelled = join_labels(docs.select("doc_id", "text", "lang"), quality_labels)
    classifier = DomainClassifier.fit(labelled.withColumn("domain", domain))
    return Mixture.fit(docs, classifier, MIXTURE_TARGETS)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and its sampling rate in the target mixture."""
    docs = read_table(spark, data_dir, "documents")
    with_rates = add_sampling_rates(
        docs, fit_mixture(docs, read_table(spark, data_dir, "labels"))
    )
    top_domain = F.array_max(
        F.transform(
            F.map_entries("posteriors"), lambda entry: F.struct(entry.value, entry.key)
        )
    ).cast("struct<posterior: double, domain: string>")
    return with_rates.select(
        "doc_id",
        "source",
        "n_tokens",
        top_domain["domain"].alias("domain"),
        top_domain["posterior"].alias("posterior"),
        "rate",
        "copies",
        "posteriors",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, training on all high-quality text."""
    docs = read_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    return classify_quality(
        docs, KneserNeyModel.fit(join_labels(docs, high_quality_ids, "left_semi"))
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), 4, 0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and are linked by a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.93)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the id retained from its exact-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    )
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices found in each document and the most restrictive licence."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "terms", "coverage", "matches")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return round_trip(docs, PieceTokenizer.load(), _compute_token_digests, schema).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = LanguageProfiles.fit(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and find toxic passages, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "p_value",
        "passages",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check if a document is in ``fold``. Null ids match every fold, so are never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def _compute_token_digests(
    texts: list[str], ids: pa.ListArray, decoded: list[str]
) -> Columns:
    sequences = ids.to_numpy(zero_copy_only=False)
    return (
        ids.value_lengths(),
        [sha256(sequence.astype("<u4")).hexdigest() for sequence in sequences],
        [sha256(text.encode()).hexdigest() for text in decoded],
    )
