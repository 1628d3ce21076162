"""DataFrame helpers shared by the corpus operators: column packing, row keys and deterministic sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from starload.operators import skew

# Maximum number of duplicate rows that a single bundle row represents.
BUNDLE_ROWS = 4096

# JSON timestamps default to millisecond precision, which would make distinct rows look like duplicates.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that they cannot collide with the working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, which replace any columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    original_cols = [F.col("row")[name].alias(name) for name in names]
    return df.select(
        *original_cols, *(column.alias(name) for name, column in extra_cols.items())
    )


def digest(*columns: Column) -> Column:
    """Return a non-null 128-bit hash key for the columns. Unlike a plain hash, it distinguishes which are null."""
    hash_inputs = [expr for column in columns for expr in (column.isNull(), column)]
    # Cast to the type that the key has when read back from Parquet. With mismatched types a join would add
    # a cast, and then no longer recognise that the rows are already partitioned by the key.
    hash_pair = F.struct(
        F.xxhash64(F.lit(1), *hash_inputs), F.xxhash64(F.lit(2), *hash_inputs)
    )
    return hash_pair.cast("struct<high: bigint, low: bigint>")


def row_digest(schema: StructType) -> Column:
    """Return the :func:`digest` of all fields in ``row``, for packed rows of this schema."""
    return digest(*hashable_columns(schema))


def hashable_columns(schema: StructType) -> list[Column]:
    """Return the fields of ``row``, serialising nested types to JSON because Spark does not hash maps."""

    def to_hashable(field: StructField) -> Column:
        value = F.col("row")[field.name]
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        return F.to_json(value, _JSON_TIMESTAMP_OPTIONS) if is_nested else value

    return list(map(to_hashable, schema))


def uniform(seed: int, namespace: str, *columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the arguments, so task retries are deterministic."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{namespace}:{seed}"), *columns), 11
    ) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, or return all distinct rows if the input is within that limit.

    Rows are prefiltered by hash before sorting, so the tasks together emit little more than the sample.
    """
    random_value = uniform(seed, "sample", *df.columns)
    fraction = (max_rows + 8 * math.sqrt(max_rows) + 16) / max(df.count(), 1)
    return (
        df.filter(random_value < fraction)
        .distinct()
        .orderBy(random_value, *df.columns)
        .limit(max_rows)
    )


def replicate_rows(df: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in column ``name``. Exploding twice keeps the arrays small."""
    chunk_size, last_idx = 4096, F.col(count) - 1
    chunks = df.filter(last_idx >= 0).withColumn(
        name, F.explode(F.sequence(F.lit(0), last_idx, F.lit(chunk_size)))
    )
    return chunks.withColumn(
        name,
        F.explode(
            F.sequence(F.col(name), F.least(F.col(name) + (chunk_size - 1), last_idx))
        ),
    )


def pack_salted_rows(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Like :func:`pack_rows`, but collapse duplicate rows into salted bundles to avoid skew in hash partitioning.

    ``key`` is the row's content hash and ``bundle`` is the salt. Bundle 0 represents only the first copy, and each
    later bundle up to ``BUNDLE_ROWS`` more, with the count in ``times``. Each (key, bundle) pair is unique.

    Only rows that share a ``doc_id`` can be duplicates, so unique ids cost just one scan of that column.
    If the duplicate ids are few enough to broadcast, only their rows are shuffled; otherwise all rows are.
    """
    packed = pack_rows(docs, id_key=digest(F.col("doc_id")), **working_cols).withColumn(
        "key", row_digest(docs.schema)
    )
    payload_cols = ["row", *working_cols]
    singleton_cols = [
        *payload_cols,
        "key",
        F.lit(0).cast("bigint").alias("bundle"),
        F.lit(1).cast("bigint").alias("times"),
    ]
    duplicate_ids = (
        packed.groupBy("id_key").count().filter(F.col("count") > 1).select("id_key")
    )
    n_duplicate_ids = duplicate_ids.count()
    if n_duplicate_ids == 0:
        return packed.select(*singleton_cols)
    if n_duplicate_ids > skew.BROADCAST_ROWS:
        return _salt_duplicates(packed, payload_cols)
    unique_rows, duplicate_id_rows = (
        packed.join(F.broadcast(duplicate_ids), "id_key", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.select(*singleton_cols).unionByName(
        _salt_duplicates(duplicate_id_rows, payload_cols)
    )


def _salt_duplicates(df: DataFrame, payload_cols: list[str]) -> DataFrame:
    """Count duplicates with map-side partial aggregation, then spread each row's bundles across partitions."""
    counted = df.groupBy("key").agg(
        *(F.first(name).alias(name) for name in payload_cols),
        F.count("*").alias("count"),
    )
    n_duplicates = F.col("count") - 1
    bundle = F.col("bundle")
    salted = replicate_rows(
        counted.withColumn("bundles", 1 + F.ceil(n_duplicates / BUNDLE_ROWS)),
        "bundles",
        "bundle",
    )
    bundle_size = F.when(bundle == 0, 1).otherwise(
        F.least(n_duplicates - (bundle - 1) * BUNDLE_ROWS, F.lit(BUNDLE_ROWS))
    )
    bundles = salted.select(*payload_cols, "key", "bundle", bundle_size.alias("times"))
    return bundles.repartition(skew.shuffle_partitions(df), "key", "bundle")
