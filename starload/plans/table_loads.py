"""Loads of individual warehouse tables from landed rows that include the file name and modification time.

These jobs validate individual dimension members and facts, whereas the file loader validates whole
files. Use them to recover valid rows from rejected files, or to load one table ahead of the others.
Records that cannot be loaded go to ``refused_members`` and ``held_back_facts``. Each job is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import first_match
from starload.operators import members
from starload.operators.cleaning import complete_rows
from starload.operators.facts import resolve_keys
from starload.operators.files import FILE_ORDER
from starload.operators.keys import find_new_rows, with_match
from starload.operators.observations import extract_observations
from starload.operators.ordering import number_rows
from starload.schema import CELL_KEY, FACTS, FILE_LOG
from starload.scratch import ScratchDirectory
from starload.session import run_concurrently
from starload.sources.csv_files import read_lookup
from starload.sources.warehouse import Warehouse


def load_provinces(
    warehouse: Warehouse, landed_rows: DataFrame, geo_lookup: str | DataFrame
) -> None:
    """Insert new provinces with coordinates from ``geo_lookup``, a CSV file with a header row or a DataFrame."""
    _load_dimensions(
        warehouse,
        [members.PROVINCE],
        landed_rows,
        read_lookup(warehouse.spark, geo_lookup),
    )


def load_industries(warehouse: Warehouse, landed_rows: DataFrame) -> None:
    """Insert new industry codes, using the first label seen for each."""
    _load_dimensions(warehouse, [members.INDUSTRY], landed_rows)


def load_variants(warehouse: Warehouse, landed_rows: DataFrame) -> None:
    """Insert new variants, assigning surrogate keys after the existing ones in order of first appearance."""
    _load_dimensions(warehouse, [members.VARIANT], landed_rows)


def load_members(
    warehouse: Warehouse, landed_rows: DataFrame, geo_lookup: str | DataFrame
) -> None:
    """Load all three dimensions in a single pass over the rows."""
    _load_dimensions(
        warehouse,
        members.DIMENSIONS,
        landed_rows,
        read_lookup(warehouse.spark, geo_lookup),
    )


def _load_dimensions(
    warehouse: Warehouse,
    dimensions: Iterable[str],
    landed_rows: DataFrame,
    places: DataFrame | None = None,
) -> None:
    """Insert each new key from the first file with a valid candidate, and record the rejected candidates."""
    tables = {
        dimension: warehouse.tables[members.DIMENSIONS[dimension]]
        for dimension in dimensions
    }
    for table in tables.values():
        table.prepare()
    existing = {dimension: table.read() for dimension, table in tables.items()}
    order_by = [*FILE_ORDER, "first_line"]
    with ScratchDirectory(warehouse.spark) as scratch:
        candidates = scratch.pin(
            members.find_member_candidates(
                complete_rows(landed_rows), existing, places, FILE_ORDER
            ).drop("n_names")
        )

        def insert_new_members(dimension: str) -> None:
            new_members = members.first_valid_candidates(
                candidates.filter(F.col("dimension") == dimension), order_by
            )
            warehouse.append_members(
                members.DIMENSIONS[dimension], new_members, [*order_by, "name"]
            )

        outcomes = candidates.select("dimension", "fault").distinct().collect()
        run_concurrently(
            warehouse.spark,
            *(
                partial(insert_new_members, dimension)
                for dimension, error in outcomes
                if not error
            ),
        )
        # All dimensions share this table. Write once, as a commit deletes the temporary files of concurrent writes.
        if any(error for _, error in outcomes):
            rejected = candidates.filter(F.col("fault").isNotNull()).withColumnRenamed(
                "fault", "reason"
            )
            warehouse.refused_members.append_absent(rejected)


def quarantine_facts(warehouse: Warehouse, resolved: DataFrame) -> None:
    """Record facts that have a rejection ``reason`` in ``held_back_facts``."""
    warehouse.held_back_facts.append_absent(
        resolved.filter(F.col("reason").isNotNull()).distinct()
    )


def append_facts(warehouse: Warehouse, landed_rows: DataFrame) -> None:
    """Append each file's facts whose dimension keys resolve, and quarantine the rest."""
    warehouse.facts.prepare()
    facts = extract_observations(landed_rows).select("file_name", *CELL_KEY, "amount")
    with ScratchDirectory(warehouse.spark) as scratch:
        resolved = scratch.pin(resolve_keys(facts, warehouse.dimensions))
        files = resolved.select("file_name").distinct()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_facts(
                resolved.filter(F.col("reason").isNull()), scratch.pin(files)
            ),
            lambda: quarantine_facts(warehouse, resolved),
        )


def release_deferred_facts(warehouse: Warehouse) -> int:
    """Append deferred facts whose three dimension keys now resolve, mark them released, and return their count.

    Unresolved facts stay deferred. If a run is interrupted between appending and marking, a retry finds
    the facts already stored under their file name and only marks them.
    """
    warehouse.facts.prepare()
    fact_cols = warehouse.released_facts.schema.names
    deferred = find_new_rows(
        warehouse.held_back_facts.read().select(fact_cols).distinct(),
        warehouse.released_facts.read(),
        fact_cols,
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        releasable = scratch.pin(
            resolve_keys(deferred, warehouse.dimensions).filter(
                F.col("reason").isNull()
            )
        )
        if count := releasable.count():
            warehouse.append_facts(
                releasable, scratch.pin(releasable.select("file_name").distinct())
            )
            warehouse.released_facts.append(releasable)
    return count


def get_deferred_fact_status(warehouse: Warehouse) -> DataFrame:
    """Return the status of every fact ever deferred.

    Includes the ``released`` flag, the first unresolved dimension (``lacking``) and the stored row count.
    """
    fact_cols = warehouse.released_facts.schema.names
    join_keys = ["file_name", *FACTS.columns]
    deferred = resolve_keys(
        warehouse.held_back_facts.read().select(fact_cols).distinct(),
        warehouse.dimensions,
    )
    existing_facts = warehouse.facts.read_months(
        warehouse.facts.months_of(warehouse.held_back_facts.read())
    )
    reason_keywords = {
        members.PROVINCE: "province",
        members.INDUSTRY: "industry",
        members.VARIANT: "variant",
    }
    missing_dimension = first_match(
        {
            dimension: F.col("reason").contains(keyword)
            for dimension, keyword in reason_keywords.items()
        }
    )
    return (
        with_match(deferred, warehouse.released_facts.read().distinct(), "released")
        .join(existing_facts.groupBy(join_keys).count(), join_keys, "left")
        .select(
            *fact_cols,
            "released",
            missing_dimension.alias("lacking"),
            F.coalesce("count", F.lit(0)).alias("n_stored"),
        )
    )


def load_valid_rows(
    warehouse: Warehouse, landed_rows: DataFrame, geo_lookup: str | DataFrame
) -> None:
    """Load all valid dimension members, then all facts whose keys resolve. The file log is not updated."""
    with ScratchDirectory(warehouse.spark) as scratch:
        landed_rows = scratch.pin(landed_rows)
        load_members(warehouse, landed_rows, geo_lookup)
        append_facts(warehouse, landed_rows)


def log_files(
    warehouse: Warehouse,
    files: DataFrame,
    order_by: Sequence[str] = FILE_ORDER,
    loaded_at: datetime | None = None,
) -> None:
    """Append new files to the file log in the given order, skipping names that exceed its length limit."""
    warehouse.log.prepare()
    valid_files = files.filter(F.length("file_name") <= FILE_LOG.limits["file_name"])
    new_files = number_rows(
        valid_files.join(warehouse.log.read(), "file_name", "left_anti"),
        order_by,
        "position",
    )
    if not new_files.isEmpty():
        warehouse.append_log(new_files, loaded_at)
