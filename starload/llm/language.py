"""Bayesian language identification from each document's text and source metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

* The text likelihood comes from a byte trigram model.
* The reliability of a declared language is estimated from the corpus itself, so a default that templates
  put on every page, regardless of its language, carries little weight.
* The prior is the language distribution of the host's *other* documents. It is smoothed hierarchically: host
  towards domain, domain towards TLD, and TLD towards the corpus distribution and the TLD's national language.

The text likelihood dominates for long texts. The other signals resolve short and ambiguous ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import digest, pack_rows, uniform, unpack_rows
from starload.llm.tokens import (
    LETTERS,
    change_mask,
    normalise_texts,
    map_text_batches,
    rows_as_lists,
    iter_text_batches,
    struct_of,
    utf8_bytes,
    valid_text,
)
from starload.operators.skew import lookup
from starload.scratch import pin

UNDETERMINED = "und"

# Country-code TLDs with one dominant language.
COUNTRY_TLDS = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_TRIGRAM_BITS = 16
# Probability mass reserved in every language for arbitrary trigrams: names, loan words, typos.
_FOREIGN_SHARE = 0.05
# Prior reliability of a declared language, and the weight of that prior as a pseudocount of documents.
_TRUST, _TRUST_DOCUMENTS = 0.9, 20.0
_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigrams per language. The last language is ``UNDETERMINED``, which is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of log-likelihoods per full text, minus the row maximum, and whether each text has letters."""
        trigrams, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for language_idx, log_probs in enumerate(self.log_probabilities):
            scores[has_letters, language_idx] = np.add.reduceat(
                log_probs.take(trigrams), offsets[:-1][has_letters], dtype=float
            )
        # Each byte appears in three trigrams but should count only once.
        return (scores - scores.max(axis=1, keepdims=True)) / 3, has_letters


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the trigrams centred on letter bytes, and per-text offsets. Non-letters count as spaces."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(normalise_texts(texts).cast(pa.string()), "", " ")
    )
    is_letter = LETTERS.take(data)
    padded = np.pad(data * is_letter, 1).astype(np.uint32)
    hashes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _TRIGRAM_BITS)
    positions = np.flatnonzero(is_letter)
    return hashes[positions].astype(np.intp), np.searchsorted(positions, offsets)


def fit_text_model(
    labelled: DataFrame,
    label: str = "lang",
    rows_per_language: int = 5_000,
    max_languages: int = 200,
    seed: int = 0,
) -> TextModel:
    """Fit a trigram model on about ``rows_per_language`` hash-sampled texts for each of the most frequent labels.

    Counting runs on the executors. Each trigram's count is discounted by one text's average contribution, so a
    single mislabelled text cannot add its language's trigrams to a label. Unlabelled rows are ignored; if there
    are no labels, the model classifies every text as undetermined.
    """
    examples = labelled.select(
        language_code(F.col(label)).alias("code"),
        valid_text(F.col("text")).alias("text"),
    )
    label_counts = (
        examples.filter(F.col("code") != UNDETERMINED).groupBy("code").count()
    )
    label_counts = dict(
        sorted(
            label_counts.orderBy(F.desc("count"), "code").limit(max_languages).collect()
        )
    )
    language_idx = _language_index(list(label_counts), F.col("code"))
    fraction = F.get(
        F.array(*(F.lit(rows_per_language / n) for n in label_counts.values())).cast(
            "array<double>"
        ),
        language_idx,
    )
    sample = examples.filter(uniform(seed, "languages", "text") < fraction).select(
        language_idx.alias("language"), "text"
    )
    partial_counts = sample.mapInArrow(
        _count_trigrams, "language bigint, trigram bigint, count bigint, texts bigint"
    )
    discounted = F.sum("count") * (1 - 1 / F.sum("texts"))
    totals = (
        partial_counts.groupBy("language", "trigram")
        .agg(discounted.alias("count"))
        .toArrow()
    )

    counts = np.full((len(label_counts) + 1, 1 << _TRIGRAM_BITS), 1e-9)
    counts[totals["language"].to_numpy(), totals["trigram"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    probs = (1 - _FOREIGN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _FOREIGN_SHARE / counts.shape[1]
    return TextModel((*label_counts, UNDETERMINED), np.log(probs).astype(np.float32))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each trigram's occurrence count and document frequency per language within a partition."""
    n_buckets, totals = 1 << _TRIGRAM_BITS, {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                trigrams, offsets = _hash_trigrams(texts)
                pair_keys = np.sort(
                    np.repeat(np.arange(len(texts)) * n_buckets, np.diff(offsets))
                    + trigrams
                )
                batch_counts = [
                    np.bincount(x, minlength=n_buckets)
                    for x in (trigrams, pair_keys[change_mask(pair_keys)] % n_buckets)
                ]
                totals[language] = totals.get(language, 0) + np.array(batch_counts)
    for language, (count, texts) in totals.items():
        seen = np.flatnonzero(count)
        languages = np.full(len(seen), language)
        yield pa.record_batch(
            {
                "language": languages,
                "trigram": seen,
                "count": count[seen],
                "texts": texts[seen],
            }
        )


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``; null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]+)", 1), F.lit("")
    )


def _language_index(languages: Sequence[str], code: Column) -> Column:
    """Return the code's zero-based index in ``languages``, -1 for an unknown code, or null for null."""
    return (
        F.array_position(
            F.array(*map(F.lit, languages)).cast("array<string>"), code
        ).cast("int")
        - 1
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    ids: Sequence[str] = ("doc_id",),
    host: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = 0.65,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return one row per document with its ``ids``, ``language``, ``confidence``, ``text_language`` and ``kept``.

    ``host`` is a host name or any other source identifier. ``declared`` is the language tag from the markup or
    metadata. Either may be omitted or null, and is then ignored. ``smoothing`` is the weight, in documents,
    that each level of the host hierarchy has as a prior for the level below it.

    ``confidence`` is the language's posterior probability, and ``text_language`` is the text-only prediction; ties
    are broken alphabetically. A document is ``kept`` if it is assigned a known language with at least
    ``min_confidence``. Null and empty texts, and those without letters, are undetermined with confidence 0,
    and do not affect any prior. Duplicate rows are preserved and each counts as a document of its host.

    The texts are read once and never shuffled.
    """
    n_languages = len(model.languages)
    signals = pin(_extract_language_signals(docs, model, ids, host, declared))

    vote_sums = F.array(*(F.sum(F.col("votes")[i]) for i in range(n_languages)))
    votes_by_declared = signals.groupBy("declared").agg(vote_sums).collect()
    hosts = pin(
        signals.filter(F.col("host").isNotNull())
        .groupBy(*_LEVELS)
        .agg(vote_sums.alias("votes"))
    )
    sites = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("suffix", "domain"):
        totals = hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        sites = lookup(sites, totals, [level], ["host"], width=n_languages)
    # Give null hosts a sentinel join key that matches no site, so it can be split like any other hot key.
    keyed = signals.drop("suffix", "domain").na.fill({"host": 0})
    joined = lookup(
        keyed,
        sites.drop("suffix", "domain"),
        ["host"],
        ["row", "text"],
        "left",
        width=n_languages,
    )

    combine = partial(
        _combine_signals, *_corpus_counts(votes_by_declared, n_languages), smoothing
    )
    zero_votes = F.array_repeat(F.lit(0.0), n_languages)
    level_votes = (F.coalesce(f"{level}_votes", zero_votes) for level in _LEVELS)
    predict_udf = F.arrow_udf(
        lambda *columns: combine(*columns),
        "struct<best: bigint, by_text: bigint, chance: double>",
    )
    predictions = joined.select(
        "row",
        predict_udf("text", "votes", "declared", "national", *level_votes).alias(
            "found"
        ),
    )

    codes = F.array(*map(F.lit, model.languages))
    language = codes[F.col("found.best")]
    confidence = F.col("found.chance")
    is_confident = (language != UNDETERMINED) & (confidence >= min_confidence)
    text_language = codes[F.col("found.by_text")]
    return unpack_rows(
        predictions,
        language=language,
        confidence=confidence,
        text_language=text_language,
        kept=is_confident,
    )


def keep_languages(
    docs: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    host: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return the documents, unchanged, that :func:`identify_languages` keeps, optionally limited to ``languages``."""
    input_cols = {
        "text": F.col("text"),
        "host": _string_or_null(host),
        "declared": _string_or_null(declared),
    }
    packed = pack_rows(
        docs, key=digest(F.col("doc_id"), *input_cols.values()), **input_cols
    )
    predictions = identify_languages(
        packed, model, ["key"], F.col("host"), F.col("declared"), min_confidence
    )
    is_accepted = F.col("kept") & F.col("language").isin(
        *(model.languages if languages is None else languages)
    )
    return unpack_rows(
        packed.join(
            pin(predictions.filter(~is_accepted).select("key")), "key", "left_anti"
        )
    )


def _string_or_null(column: Column | None) -> Column:
    return (F.lit(None) if column is None else column).cast("string")


def _extract_language_signals(
    docs: DataFrame,
    model: TextModel,
    ids: Sequence[str],
    host: Column | None,
    declared: Column | None,
) -> DataFrame:
    """Return one narrow row per document. ``votes`` holds text-only probabilities, or zeros if there are no letters."""

    def score_texts(texts: pa.Array) -> pa.Array:
        log_likelihoods, has_letters = model.log_likelihoods(texts)
        votes = _normalise_rows(np.exp(log_likelihoods)) * has_letters[:, None]
        return struct_of(
            text=rows_as_lists(log_likelihoods.astype(np.float32)),
            votes=rows_as_lists(votes.round(4)),
        )

    hostname = F.nullif(F.btrim(F.lower(_string_or_null(host)), F.lit(". ")), F.lit(""))
    tld = F.regexp_extract(hostname, r"\.([^.]+)$", 1)
    # Under suffixes such as co.uk, a domain has three labels.
    has_compound_suffix = hostname.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    domain = F.when(
        has_compound_suffix, F.substring_index(hostname, ".", -3)
    ).otherwise(F.substring_index(hostname, ".", -2))
    tld_language_idx = F.lit(-1)
    for language_idx, code in enumerate(model.languages):
        if code in COUNTRY_TLDS:
            tld_language_idx = F.when(
                tld.isin(*COUNTRY_TLDS[code].split()), language_idx
            ).otherwise(tld_language_idx)
    # A declared language that is unknown to the model maps to UNDETERMINED.
    declared_idx = F.pmod(
        _language_index(model.languages, language_code(_string_or_null(declared))),
        F.lit(len(model.languages)),
    )
    return docs.select(
        F.struct(*ids).alias("row"),
        F.xxhash64(tld).alias("suffix"),
        F.xxhash64(domain).alias("domain"),
        F.when(hostname.isNotNull(), F.xxhash64(hostname)).alias("host"),
        F.coalesce(declared_idx, F.lit(-1)).alias("declared"),
        tld_language_idx.alias("national"),
        map_text_batches(
            F.col("text"),
            score_texts,
            "struct<text: array<float>, votes: array<double>>",
        ).alias("weighed"),
    ).select("row", *_LEVELS, "declared", "national", "weighed.*")


def _corpus_counts(
    votes_by_declared: list, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus vote totals and the P(declared | language) matrix.

    Rows are declared languages and columns are actual languages. The last row is for documents with no declaration.
    """
    counts = np.zeros((n_languages + 1, n_languages))
    for declared, votes in votes_by_declared:
        counts[declared] = votes
    prior = _TRUST * np.eye(n_languages) + (1 - _TRUST) / n_languages
    declared_probs = _normalise_rows((counts[:-1] + _TRUST_DOCUMENTS * prior).T).T
    return counts.sum(axis=0), np.vstack([declared_probs, np.ones(n_languages)])


def _combine_signals(
    corpus_votes: np.ndarray, claims: np.ndarray, smoothing: float, *columns: pa.Array
) -> pa.Array:
    def to_matrix(lists: pa.Array) -> np.ndarray:
        return lists.flatten().to_numpy().reshape(-1, len(corpus_votes))

    text_scores, doc_votes, (declared_idx, tld_language_idx) = (
        to_matrix(columns[0]),
        to_matrix(columns[1]),
        (col.to_numpy() for col in columns[2:4]),
    )
    prior = _normalise_rows(corpus_votes - doc_votes + 1)
    prior = _normalise_rows(
        prior + 3 * (tld_language_idx[:, None] == np.arange(len(corpus_votes)))
    )
    for level_votes in columns[4:]:
        prior = _normalise_rows(
            np.maximum(to_matrix(level_votes) - doc_votes, 0).round(4)
            + smoothing * prior
        )
    posterior = _normalise_rows(
        np.exp(text_scores.astype(float)) * claims[declared_idx] * prior
    )

    has_letters = doc_votes.any(axis=1)
    undetermined_idx = len(corpus_votes) - 1
    return struct_of(
        best=np.where(has_letters, posterior.argmax(axis=1), undetermined_idx),
        by_text=np.where(has_letters, text_scores.argmax(axis=1), undetermined_idx),
        chance=posterior.max(axis=1).round(6) * has_letters,
    )


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
