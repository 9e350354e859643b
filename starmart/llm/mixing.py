"""Resample a corpus to target domain weights using soft domain assignments.

A classifier, trained on a labelled table, gives each document a posterior over the domains. A
document of n tokens with posterior p, sampled at rate r, adds ``r * n * p[d]`` expected tokens
to domain d. Rates are fitted by least squares so that these totals meet the targets, under the
constraint ``0 <= r <= max_rate``, by accelerated projected gradient descent (FISTA).

Each descent step is one pass over the materialized posteriors, in which every task updates its
documents' rates and returns a total per domain. Rates are not persisted between steps: a document's
rate is determined by its posterior and the step history, so a retried task can recompute it.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import Draws
from starmart.llm.batches import Columns, annotate_texts, map_batches
from starmart.llm.tables import sample_per_label
from starmart.llm.vocabulary import Vocabulary
from starmart.llm.words import Words, as_written, count_words, look_up
from starmart.operators.relational import sum_measures
from starmart.sources.scratch import materialize, scratch_scope

Weights = Mapping[str, float]
Targets = Weights | Callable[[Weights], Weights]
"""Per-domain weights, or a function that computes them from the corpus's per-domain token counts."""

ONLY_DOMAIN = "all"
"""Fallback domain for a classifier trained without labelled rows."""

_SMOOTHING_FACTOR = 0.1
_MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over frequent words, with word shapes for out-of-vocabulary words."""

    domains: list[str]
    vocabulary: Vocabulary
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, docs_per_domain: int = 3_000, vocab_size: int = 30_000
    ) -> "DomainClassifier":
        """Train on about ``docs_per_domain`` rows of ``(doc_id, text, domain)`` per domain.

        The domain can be any label, such as a source, language or topic. Null domains are ignored.
        """
        training_docs = labelled.select(
            "doc_id", "text", F.col("domain").cast("string").alias("label")
        )
        sample, doc_counts = sample_per_label(training_docs, docs_per_domain)
        doc_counts = dict(sorted(doc_counts.items())) or {ONLY_DOMAIN: 1}
        with scratch_scope():
            word_counts = materialize(count_words(sample, as_written))
            vocabulary = Vocabulary.most_used(word_counts, vocab_size)
            encoded = annotate_texts(
                word_counts,
                lambda batch: [vocabulary.symbols(batch)],
                "symbol long",
                "word",
            )
            symbol_counts = sum_measures(
                encoded, ["symbol", "label"], ["uses"]
            ).toArrow()

        counts = np.zeros((len(vocabulary), len(doc_counts)))
        domain_indices = look_up(
            symbol_counts["label"].to_pylist(),
            {name: i for i, name in enumerate(doc_counts)},
        )
        counts[symbol_counts["symbol"].to_numpy(), domain_indices] = symbol_counts[
            "uses"
        ].to_numpy()
        pooled_probs = (counts.sum(axis=1, keepdims=True) + 1) / (
            counts.sum() + len(counts)
        )
        likelihoods = (1 - _SMOOTHING_FACTOR) * counts / counts.sum(axis=0).clip(
            1
        ) + _SMOOTHING_FACTOR * pooled_probs
        return cls(
            list(doc_counts),
            vocabulary,
            np.log([*doc_counts.values()]),
            np.log(likelihoods),
        )

    def classify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its posterior over ``domains``.

        Words are far from independent, so the log-likelihood is divided by the square root of the
        word count. Otherwise the posterior of every long text would collapse onto one domain.
        """
        words = Words.of(texts, as_written())
        log_likelihoods = words.totals(
            self.log_likelihoods[self.vocabulary.symbols(words.vocabulary)]
        )
        scores = (
            self.log_priors + log_likelihoods / np.sqrt(words.counts.clip(1))[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return words.counts, exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DescentHistory:
    """Each descent step's momentum and its gradient with respect to the domain totals."""

    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute sampling rates for ``posteriors`` by replaying the projected gradient steps."""
        rates = prev_rates = np.full(len(posteriors), self.first_rate)
        for momentum, gradient in self.steps:
            unclipped = (
                rates
                + momentum * (rates - prev_rates)
                - (posteriors * gradient).sum(axis=1)
            )
            rates, prev_rates = unclipped.clip(0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain."""

    classifier: DomainClassifier
    descent: DescentHistory
    available: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        targets: Targets,
        total_tokens: float | None = None,
        max_rate: float = 4.0,
        tolerance: float = 1e-4,
        max_steps: int = 200,
    ) -> "Mixture":
        """Fit sampling rates on all ``docs`` for ``total_tokens`` words (default: the corpus size).

        Weights are normalised to sum to 1, and missing domains get 0. Fitting stops when every
        domain's error is within ``tolerance`` as a fraction of the total, or the totals stall.
        Infeasible targets are approximated as closely as possible, with errors weighted by
        inverse domain size; compare ``expected`` with ``wanted``.
        """
        domains = classifier.domains
        with scratch_scope():
            broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

            def classify_batch(texts: list[str]) -> Columns:
                token_counts, posteriors = broadcast_classifier.value.classify(texts)
                return token_counts, list(posteriors)

            members = annotate_texts(
                docs.select("text"), classify_batch, _MEMBERSHIP_SCHEMA
            ).drop("text")
            compute_totals = partial(
                _expected_domain_tokens, materialize(members), len(domains)
            )
            available = compute_totals(DescentHistory(1.0, 1.0))
            weights = (
                targets(_to_domain_dict(domains, available))
                if callable(targets)
                else targets
            )
            token_budget = available.sum() if total_tokens is None else total_tokens
            target_totals = token_budget * _normalise_weights(
                weights, domains, may_be_zero=not available.any()
            )

            descent = DescentHistory(
                min(max_rate, token_budget / max(available.sum(), 1)), max_rate
            )
            totals = prev_totals = available * descent.first_rate
            for step in range(max_steps):
                stalled = (
                    step
                    and np.abs(totals - prev_totals).max()
                    <= tolerance * token_budget / 100
                )
                if (
                    stalled
                    or np.abs(totals - target_totals).max() <= tolerance * token_budget
                ):
                    break
                # Totals are linear in the rates. With this scaling, a step size of 1 is stable.
                momentum = step / (step + 3)
                residual = totals + momentum * (totals - prev_totals) - target_totals
                gradient = residual / available.clip(1e-12)
                descent = replace(descent, steps=(*descent.steps, (momentum, gradient)))
                totals, prev_totals = compute_totals(descent), totals
        token_stats = (
            _to_domain_dict(domains, counts)
            for counts in (available, target_totals, totals)
        )
        return cls(classifier, descent, *token_stats)


def add_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies`` to every row.

    ``copies`` is the rate stochastically rounded using a hash of ``doc_id``, so its expected value
    is the rate. Rows with equal or null ids share the same random draw. A text without words has
    the prior as its posterior, and rate 0. Empty input returns an empty result.
    """
    broadcast_mixture = docs.sparkSession.sparkContext.broadcast(mixture)

    def compute_rates(texts: list[str]) -> Columns:
        token_counts, posteriors = broadcast_mixture.value.classifier.classify(texts)
        return (
            token_counts,
            list(posteriors),
            broadcast_mixture.value.descent.rates(posteriors) * (token_counts > 0),
        )

    return annotate_texts(
        docs, compute_rates, f"{_MEMBERSHIP_SCHEMA}, rate double"
    ).withColumns(
        {
            "posteriors": F.map_from_arrays(
                F.lit(mixture.classifier.domains), "posteriors"
            ),
            "copies": F.floor(
                F.col("rate") + Draws(seed, "doc_id", "mixture").uniform()
            ),
        }
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row unchanged ``copies`` times, with no shuffle; see :func:`add_sampling_rates`."""
    with_rates = add_sampling_rates(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), mixture, seed
    )
    return with_rates.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def temperature_targets(
    exponent: float, weight_caps: Weights | None = None
) -> Callable[[Weights], Weights]:
    """Build temperature sampling targets that weight domains by size raised to ``exponent``.

    An exponent of 1 keeps the corpus proportions and 0 makes them uniform. Domains in
    ``weight_caps`` instead get the smaller of their cap and their share of the corpus.
    """

    def compute_weights(available: Weights) -> Weights:
        non_empty = {name: count for name, count in available.items() if count > 0}
        shares = {
            name: count / sum(non_empty.values()) for name, count in non_empty.items()
        }
        capped = {
            name: min(weight_caps[name], shares[name])
            for name in shares
            if name in (weight_caps or {})
        }
        uncapped = {
            name: share**exponent
            for name, share in shares.items()
            if name not in capped
        }
        remaining_weight = 1 - sum(capped.values())
        return capped | {
            name: remaining_weight * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }

    return compute_weights


def _to_domain_dict(domains: list[str], values: np.ndarray) -> dict[str, float]:
    return dict(zip(domains, values.tolist()))


def _normalise_weights(
    weights: Weights, domains: list[str], may_be_zero: bool
) -> np.ndarray:
    if unknown := sorted(set(weights) - set(domains)):
        raise ValueError(f"The classifier knows no domain {', '.join(unknown)}.")
    values = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if not (values >= 0).all() or not (values.any() or may_be_zero):
        raise ValueError("Target weights must not be negative, nor all zero.")
    return values / (values.sum() or 1)


def _expected_domain_tokens(
    members: DataFrame, domains: int, descent: DescentHistory
) -> np.ndarray:
    """Return the expected token count per domain at the sampling rates given by ``descent``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(domains)
        for batch in batches:
            posteriors = batch["posteriors"].flatten().to_numpy().reshape(-1, domains)
            totals += (
                descent.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield [[totals]]

    partial_sums = map_batches(members, sum_partition, "totals array<double>")
    sums = partial_sums.agg(
        *(F.sum(F.col("totals")[domain]) for domain in range(domains))
    ).first()
    return np.array([total or 0.0 for total in sums])
