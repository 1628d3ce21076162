"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its share of the budget divided by its size. Each document's copy count is drawn
from a Poisson distribution with that mean, which both downsamples large sources and upsamples small ones
without ranking within a source. Sampling is hash-based, so the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import (
    pack_salted_rows,
    digest,
    replicate_rows,
    uniform,
    unpack_rows,
)
from starload.llm.tokens import change_mask
from starload.operators.columns import with_computed
from starload.operators.skew import lookup
from starload.scratch import create_local_df, pin


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    budget: float | None = None,
    size: Column | None = None,
    source: str = "source",
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample documents so that each source has its target share, and shuffle the result.

    ``weights`` gives the relative target per source; unlisted sources are dropped, and listed sources with no
    data are excluded from normalisation. Without ``weights``, a source's weight is its size to the power
    ``exponent``: 1 keeps the natural mixture and 0 makes it uniform. ``size`` measures a document, by default
    in UTF-8 bytes; ``F.lit(1)`` mixes by row count. ``budget`` is the expected total size, by default the input's.

    Rows are repartitioned and sorted within partitions by ``shuffle_key``. With ``annotate``, the output includes
    that key, the source's ``rate``, the document's ``n_copies`` and the zero-based ``copy`` index.

    Null is treated as its own source. Null and empty texts have size 0 and are sampled at their source's rate; a
    source of size 0 has rate 0. Sampling hashes the whole row, so ids may be null or duplicated. Duplicate rows
    count as separate documents: each bundle draws one ``n_copies`` using the sum of their means, which has the
    same distribution as the sum of independent draws.
    """
    size = F.octet_length("text") if size is None else size
    source_name = F.col(source).cast("string")
    rates = compute_sampling_rates(
        docs.select(source_name.alias("source"), size.alias("size")),
        weights,
        exponent,
        budget,
    )
    packed = pack_salted_rows(docs, source=digest(source_name))
    key_cols = ["key", "bundle"]
    with_rates = lookup(
        packed,
        rates.select(digest(F.col("source")).alias("source"), "rate"),
        ["source"],
        key_cols,
    )

    n_copies = poisson_quantile(
        uniform(seed, "copies", *key_cols), F.col("rate") * F.col("times")
    )
    copies = replicate_rows(
        with_computed(with_rates, n_copies=n_copies), "n_copies", "copy"
    )
    keyed = copies.withColumn("shuffle_key", F.xxhash64(F.lit(seed), *key_cols, "copy"))
    extra_cols = {
        column: F.col(column)
        for column in ("rate", "n_copies", "copy", "shuffle_key")
        if annotate
    }
    return unpack_rows(
        keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key"),
        **extra_cols,
    )


def compute_sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    budget: float | None,
) -> DataFrame:
    """Aggregate (``source``, ``size``) rows into the total ``size``, ``share`` and ``rate`` of each included source."""
    if not all(
        0 <= value < math.inf for value in [budget or 0, *(weights or {}).values()]
    ):
        raise ValueError("weights and budget must be finite and not negative")
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > 0)
    )
    if weights is None:
        totals = totals.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        weight_rows = [
            (name, float(weight)) for name, weight in weights.items() if weight > 0
        ]
        targets = create_local_df(
            sizes.sparkSession, weight_rows, "name string, weight double"
        )
        totals = totals.join(targets, F.col("source").eqNullSafe(F.col("name")))
    totals = pin(totals)
    total_size, total_weight = totals.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total_weight)
    rate = share * F.lit(total_size if budget is None else budget) / F.col("size")
    return totals.select(
        "source", "size", share.alias("share"), rate.cast("double").alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, for any mean."""

    def invert_cdf(probs, means):
        probs, means = probs.to_numpy(), means.to_numpy()
        order = np.argsort(means)
        counts = np.zeros(len(probs), np.int64)
        for indices in np.split(order, np.flatnonzero(change_mask(means[order])))[1:]:
            if means[indices[0]] > 0:
                min_count, cdf = _poisson_cdf(means[indices[0]])
                counts[indices] = min_count + np.searchsorted(
                    cdf, probs[indices], side="right"
                )
        return pa.array(counts)

    return F.arrow_udf(invert_cdf, "bigint")(probability, mean)


def _poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return the starting count and the values of the Poisson CDF, with negligible tails truncated.

    Computed in log space, since ``exp(-mean)`` underflows to zero for means above 745.
    """
    half_width = 10 * math.sqrt(mean) + 20
    counts = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
    log_mass = np.append(0, np.cumsum(np.log(mean / counts[1:])))
    cdf = np.cumsum(np.exp(log_mass - log_mass.max()))
    return int(counts[0]), cdf / cdf[-1]
