"""Document quality scoring from text statistics: two heuristic rules, then boosted trees trained on labelled data.

Features with a known direction have monotonic constraints. More symbols, uppercase text or repetition can
therefore never raise a score, even far outside the training distribution.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.boosting import BoostingConfig, TreeEnsemble
from starload.llm.frames import bounded_sample, pack_rows, unpack_rows
from starload.llm.tokens import (
    Words,
    window_coverage_mask,
    map_text_batches,
    rows_as_lists,
    mix64,
    struct_of,
    window_hashes,
    window_starts,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8

# Model features and their monotonic constraints: -1 non-increasing, 1 non-decreasing, 0 unconstrained.
FEATURES = {
    "log_words": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "stops_per_word": 0,
    "letter_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "exclamations_per_word": -1,
    "doubled_word_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
}

_BYTE_KINDS = {
    "symbol": b"#*$%&|<>",
    "capital": string.ascii_uppercase.encode(),
    "other_letter": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "digit": string.digits.encode(),
    "exclamation": b"!",
    "stop": b".,;:?",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_KIND_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(_BYTE_KINDS.values(), 1) if byte in members),
            0,
        )
        for byte in range(256)
    ]
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> TreeEnsemble:
    """Fit the model on up to ``max_rows`` documents, hash-sampled from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Features are collected to the driver, but the text is not. Label rows containing a null are ignored; with no
    labels, every score is 0.5. Duplicate labels count once, and if several documents share an id, the one with
    the fewest words is used.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("double") > 0).alias("good")
    ).na.drop()
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(valid_labels, max_rows, seed)), "doc_id"
    )
    features = map_text_batches(
        F.col("text"),
        lambda texts: rows_as_lists(_compute_features(_compute_text_stats(texts))),
        "array<double>",
    )
    sample = (
        labelled.withColumn("features", features)
        .groupBy(valid_labels.columns)
        .agg(F.min("features").alias("features"))
    )
    table = sample.toArrow().sort_by(
        [(name, "ascending") for name in valid_labels.columns]
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return boosting.fit(
        feature_matrix, table["good"].to_numpy().astype(float), list(FEATURES.values())
    )


def score_quality(
    docs: DataFrame,
    model: TreeEnsemble,
    min_score: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add counts over the full ``text``, plus ``score``, ``base_failed`` and ``kept``, in one scan with no shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by 8-grams that occur more than once in the text).

    ``base_failed`` flags too few words or too much repetition. A document is ``kept`` if it passes those rules
    and scores at least ``min_score``. Null and empty texts have all-zero counts and fail. Rows are scored
    independently, so duplicates get identical results and other columns may hold any values.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        stats = _compute_text_stats(texts)
        return struct_of(
            **{name: stats[name] for name in COUNTS},
            score=model.probability(_compute_features(stats)),
        )

    ddl = f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}, score: double>"
    scored = pack_rows(docs, found=map_text_batches(F.col("text"), score_batch, ddl))
    metrics = {name: F.col("found")[name] for name in (*COUNTS, "score")}
    failed = (metrics["n_words"] < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    return unpack_rows(
        scored,
        **metrics,
        base_failed=failed,
        kept=~failed & (metrics["score"] >= min_score),
    )


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word, line and repetition counts for each text."""
    words = Words(texts)
    hashes = words.hashes()

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(words.text[selection], minlength=len(texts))

    n_kinds = len(_BYTE_KINDS) + 1
    bin_ids = np.repeat(
        np.arange(len(texts)) * n_kinds, np.diff(words.offsets)
    ) + _KIND_OF_BYTE.take(words.data)
    byte_counts = dict(
        zip(
            _BYTE_KINDS,
            np.bincount(bin_ids, minlength=len(texts) * n_kinds)
            .reshape(-1, n_kinds)
            .T[1:],
        )
    )

    starts = window_starts(words.text, REPEAT_WINDOW)
    ngram_hashes = window_hashes(hashes, range(REPEAT_WINDOW))[starts] + mix64(
        words.text[starts].astype(np.uint64)
    )
    _, inverse, ngram_counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    bigram_starts = window_starts(words.text, 2)
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        **byte_counts,
        "n_words": words.counts,
        "word_chars": np.diff(words.offsets) - byte_counts["uncounted"],
        "n_symbols": byte_counts["symbol"],
        "n_lines": np.array([len(lines) for lines in lines_per_text], np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": count_per_text(
            window_coverage_mask(
                starts[ngram_counts[inverse] > 1], REPEAT_WINDOW, len(hashes)
            )
        ),
        "n_short_words": count_per_text(words.ends - words.starts <= 3),
        "n_doubled_words": count_per_text(
            bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
        ),
    }


def _compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix in ``FEATURES`` order, using ratios so texts of any length are comparable."""
    words, chars, lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    ratios = {
        "log_words": np.log(words),
        "mean_word_length": chars / words,
        "words_per_line": words / lines,
        "short_word_share": counts["n_short_words"] / words,
        "stops_per_word": counts["stop"] / words,
        "letter_share": (counts["capital"] + counts["other_letter"]) / chars,
        "symbol_share": counts["symbol"] / chars,
        "capital_share": counts["capital"] / chars,
        "digit_share": counts["digit"] / chars,
        "exclamations_per_word": counts["exclamation"] / words,
        "doubled_word_share": counts["n_doubled_words"] / words,
        "dup_line_share": counts["n_dup_lines"] / lines,
        "repeat_word_share": counts["n_repeat_words"] / words,
    }
    return np.column_stack([ratios[name] for name in FEATURES])
