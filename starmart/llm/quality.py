"""Quality filtering by per-language perplexity quantile, using a model trained on trusted text.

Perplexity scales differ between languages, so a global threshold would filter out the languages
that the model covers least. (Based on Wenzek et al., "CCNet".)
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.kneser_ney import KneserNeyModel
from starmart.llm.tables import self_cleaning
from starmart.operators.skew import join_groups
from starmart.sources.scratch import materialize

_BINS_PER_NAT = 1000


@self_cleaning
def classify_quality(
    docs: DataFrame, model: KneserNeyModel, quantile: float = 0.9
) -> DataFrame:
    """Score each ``(doc_id, lang, text)`` row and flag whether it passes the perplexity filter.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, the language's ``threshold`` and
    ``kept``. The threshold is the ``quantile`` of the language's perplexities, rounded up in steps
    of 0.1%, so ties get the same result. Null is treated as a separate language. A text without
    words has null perplexity, is excluded from the quantile and is not kept. Duplicate rows and
    null ids are processed normally, extra columns are ignored, and empty input returns an empty
    result.

    Documents in the model's training set score better than comparable unseen documents.
    """
    if not 0 < quantile <= 1:
        raise ValueError("The quantile must be in (0, 1].")
    log_perplexity = F.when(
        F.col("n_words") > 0, -F.col("log_probability") / (F.col("n_words") + 1)
    )
    scored = model.score(docs.select("doc_id", "lang", "text")).withColumns(
        {
            "language": F.array(
                "lang"
            ),  # Null-safe join key: unlike null, [null] matches itself.
            "perplexity": F.exp(log_perplexity),
            "bin": F.ceil(log_perplexity * _BINS_PER_NAT),
        }
    )
    cutoffs = materialize(_compute_cutoff_bins(scored, quantile))
    return join_groups(
        scored, cutoffs, ["language"], "doc_id", "documents", "left"
    ).select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        F.exp(F.col("cutoff") / _BINS_PER_NAT).alias("threshold"),
        F.coalesce(F.col("bin") <= F.col("cutoff"), F.lit(False)).alias("kept"),
    )


def _compute_cutoff_bins(scored: DataFrame, quantile: float) -> DataFrame:
    """Return each language's highest kept bin. The window runs over a histogram, not documents."""
    histogram = (
        scored.filter(F.col("bin").isNotNull()).groupBy("language", "bin").count()
    )
    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy("bin")) / F.sum(
        "count"
    ).over(language_window)
    candidate_bins = histogram.withColumn(
        "reached", F.when(cumulative_share >= quantile, F.col("bin"))
    )
    return candidate_bins.groupBy("language").agg(
        F.min("reached").alias("cutoff"), F.sum("count").alias("documents")
    )
