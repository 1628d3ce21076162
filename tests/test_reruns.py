"""Check that jobs that modify tables are idempotent and write only the affected month partitions."""

from datetime import date, datetime

import pytest

from starload.plans import corrections, table_loads
from starload.plans.initial_load import load_history
from starload.plans.revisions import CurrentValues
from starload.plans.summary import SalesSummary
from starload.plans.uploads import UploadStage
from starload.sources.snapshot import Snapshot
from starload.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.deliveries import (
    HEADER,
    SimulatedCrash,
    list_parquet_files,
    inject_crash,
)
from tests.support.snapshots import write_snapshot

JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))


def make_feed_row(month, naics, value, geo="Avon", dguid="A35", variant="U"):
    return f"2020-{month:02}", geo, dguid, variant, naics, value


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    files = {
        "2020-01_a.csv": [
            make_feed_row(1, "Food [311]", "10"),
            make_feed_row(1, "Wood [321]", "4"),
            make_feed_row(1, "Timber [321]", "4"),
        ],
        "2020-01_b.csv": [
            make_feed_row(1, "Food [311]", "11"),
            make_feed_row(1, "Food [311]", "12"),
            make_feed_row(1, "Logs [321]", "5"),
        ],
        "2020-02_a.csv": [make_feed_row(2, "Food [311]", "20", "Brel", "A24", "T")],
    }
    source = [
        make_feed_row(1, "Food [311]", "9"),
        make_feed_row(1, "Feed [3111]", "8"),
        make_feed_row(1, "Feed [3111]", "8.0"),
    ]
    source += [
        make_feed_row(1, "Wood [321]", "7"),
        make_feed_row(2, "Food [311]", "x"),
        make_feed_row(2, "Food [311]", "x"),
    ]
    source += [make_feed_row(3, "Food [311]", "3", geo="Lost")]
    rows_by_table = {
        "source_observations": [
            (*fields[:5], None, None, fields[5], None, None) for fields in source
        ],
        "landing_files": [
            (name, datetime(2020, 5, day)) for day, name in enumerate(files, start=1)
        ],
        "landing_rows": [
            (name, line, *fields, None)
            for name in files
            for line, fields in enumerate(files[name])
        ],
        "csv_uploads": [
            (
                "good.csv",
                f"{HEADER}\n2020-01,Avon,A35,U,Food [311],1\n2020-01,Avon,A35,U,Food [311],1.0",
            ),
            (
                "bad.csv",
                f"{HEADER}\n2020-01,Avon,A35,U,Food [311],1\n2020-01,Avon,A35,U,Food [311],x",
            ),
            ("broken.csv", f'{HEADER}\n"'),
        ],
        "place_coordinates": [("Avon", "1", "2"), ("Brel", "3", "4")],
        "dim_province": [(35, "Avon", "1", "2")],
        "dim_naics": [("311", "Food"), ("3111", "Feed")],
        "dim_seasonal_adjustment": [(4, "U")],
        "dim_file_log": [
            (month, f"2020-0{month}", f"2020-0{month}.csv", None, None)
            for month in (1, 2, 3)
        ],
        "fact_sales": [
            (JAN, 35, 4, "311", 1.0),
            (FEB, 35, 4, "311", 2.0),
            *[(MAR, 35, 4, "311", 3.0)] * 2,
        ],
    }
    return Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("stored"), rows_by_table)
    )


@pytest.fixture
def warehouse(spark, stored, tmp_path):
    return Warehouse(spark, str(tmp_path)).import_tables(stored.warehouse_tables())


def values(table, column="value"):
    return sorted(row[column] for row in table.read().collect())


def get_rewritten_months(table, files_before):
    return sorted(
        name[6:13]
        for name, files in list_parquet_files(table.path).items()
        if files != files_before.get(name)
    )


def test_deferred_facts_are_appended_after_dimensions_load(stored, warehouse):
    table_loads.append_facts(warehouse, stored.pending)
    assert values(warehouse.facts) == [1, 2, 3, 3, 10, 11, 12]
    reasons = [
        "unknown industry",
        "unknown industry",
        "unknown province,unknown variant",
    ]
    assert values(warehouse.held_back_facts, "reason") == reasons

    for _ in range(2):
        table_loads.load_provinces(warehouse, stored.pending, stored.places)
        table_loads.load_industries(warehouse, stored.pending)
        table_loads.load_variants(warehouse, stored.pending)
        table_loads.log_files(warehouse, stored.listing)
    table_loads.append_facts(warehouse, stored.pending)

    assert values(warehouse.facts) == [1, 2, 3, 3, 4, 5, 10, 11, 12, 20]
    assert values(warehouse.provinces, "id") == [24, 35]
    assert values(warehouse.industries, "name") == ["Feed", "Food", "Logs"]
    assert values(warehouse.variants, "id") == [4, 5]
    assert values(warehouse.log, "id") == [1, 2, 3, 4, 5, 6]
    expected_rejects = [
        ("naics", "2020-01_a.csv", "321", "Timber", "conflicting names")
    ]
    assert_same_rows(warehouse.refused_members.read(), expected_rejects)


def test_deferred_facts_are_released_exactly_once_after_crash(
    stored, warehouse, monkeypatch
):
    table_loads.append_facts(warehouse, stored.pending)
    table_loads.load_industries(warehouse, stored.pending)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, warehouse, "append_facts", after=True)
        table_loads.release_deferred_facts(warehouse)
    assert [table_loads.release_deferred_facts(warehouse) for _ in range(2)] == [2, 0]
    status = table_loads.get_deferred_fact_status(warehouse).select(
        "value", "released", "lacking", "n_stored"
    )
    assert_same_rows(
        status,
        [(4.0, True, None, 1), (5.0, True, None, 1), (20.0, False, "province", 0)],
    )


def test_variant_id_repair_is_idempotent_after_crash(
    spark, tables, tmp_path, monkeypatch
):
    source = [
        make_feed_row(1, "Food [311]", "1"),
        make_feed_row(1, "Food [311]", "2", variant="T"),
        make_feed_row(2, "Food [311]", "3"),
    ]
    snapshot = tables(
        source_observations=[
            (*fields[:5], None, None, fields[5], None, None) for fields in source
        ],
        dim_seasonal_adjustment=[(1, "U"), (2, "T")],
        fact_sales=[
            (JAN, 35, 2, "311", 1.0),
            (JAN, None, 2, None, 9.0),
            (JAN, 35, 1, "311", 2.0),
            (FEB, 35, 1, "311", 3.0),
        ],
    )
    warehouse_tables = snapshot.warehouse_tables()
    control, crashed = (
        Warehouse(spark, str(tmp_path / name)).import_tables(warehouse_tables)
        for name in "ab"
    )
    files_before = list_parquet_files(control.facts.path)
    assert_same_rows(
        corrections.repair_variant_ids(control, snapshot.source),
        [(JAN, 2, 1, 2), (JAN, 1, 2, 1)],
    )
    assert get_rewritten_months(control.facts, files_before) == ["2020-01"]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, crashed.facts, "overwrite_months", after=True)
        corrections.repair_variant_ids(crashed, snapshot.source)
    corrections.repair_variant_ids(crashed, snapshot.source)
    assert_same_rows(
        crashed.facts.read().select("id_seasonal", "value"),
        [(1, 1.0), (1, 9.0), (2, 2.0), (1, 3.0)],
    )


def test_restatement_overwrites_months_even_when_replacement_is_empty(
    stored, warehouse
):
    files_before = list_parquet_files(warehouse.facts.path)
    for _ in range(2):
        corrections.restate_months(warehouse, stored.pending)
    assert values(warehouse.facts) == [3, 3, 11, 12]
    assert values(warehouse.held_back_facts) == [5, 20]
    assert get_rewritten_months(warehouse.facts, files_before) == ["2020-01", "2020-02"]


def test_backfill_adds_late_rows_once_and_ignores_revisions(stored, warehouse):
    for _ in range(2):
        corrections.backfill_late_rows(warehouse, stored.source)
    assert values(warehouse.facts) == [1, 2, 3, 3, 8]
    assert values(warehouse.held_back_facts) == [7]


def test_repair_rewrites_only_months_with_duplicates(warehouse):
    files_before = list_parquet_files(warehouse.facts.path)
    corrections.repair_duplicates(warehouse.facts)
    assert get_rewritten_months(warehouse.facts, files_before) == ["2020-03"]
    assert corrections.repair_duplicates(warehouse.facts).filter("repaired").isEmpty()
    assert values(warehouse.facts) == [1, 2, 3]


def test_incremental_merge_matches_bulk_merge(spark, stored, tmp_path):
    current = CurrentValues(spark, str(tmp_path / "current"))
    current.start_from(stored.facts, stored.variants)
    files_before = list_parquet_files(current.table.path)
    for condition in ("file_name = '2020-01_a.csv'", "file_name > '2020-01_a.csv'"):
        current.merge(stored.pending.filter(condition))
    incremental_rows = current.read().collect()
    current.merge(stored.pending)
    current.merge(stored.pending.filter("file_name = '2020-01_a.csv'"))
    assert_same_rows(current.read(), incremental_rows)
    assert values(current) == [2, 3, 5, 12, 20]
    assert get_rewritten_months(current.table, files_before) == ["2020-01", "2020-02"]


def test_summary_counts_each_file_exactly_once_after_crash(
    spark, stored, tmp_path, monkeypatch
):
    summary = SalesSummary(spark, str(tmp_path))
    summary.start_from(stored.facts, stored.variants)
    files_before = list_parquet_files(summary.table.path)
    # No pending file has March facts, so the update must not read the March contributions partition.
    for part_file in tmp_path.glob("contributions/month=2020-03-01/*.parquet"):
        part_file.write_bytes(b"corrupted for the test")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, summary.table, "overwrite_months", after=True)
        summary.fold_in(stored.pending)
    summary.fold_in(stored.pending)
    assert get_rewritten_months(summary.table, files_before) == ["2020-01", "2020-02"]

    files_before = list_parquet_files(summary.table.path)
    summary.fold_in(stored.pending)
    assert get_rewritten_months(summary.table, files_before) == []
    assert values(summary.table, "total_value") == [2, 6, 9, 20, 34]


def test_uploads_are_staged_exactly_once_after_crash(
    spark, stored, tmp_path, monkeypatch
):
    stage = UploadStage(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, stage.facts, "append", after=True)
        stage.load(stored.uploads)
    for _ in range(2):
        stage.load(stored.uploads)
    assert values(stage.facts, "path") == ["good.csv"]
    assert_same_rows(
        stage.outcomes.read(),
        [
            ("good.csv", "loaded", None),
            ("bad.csv", "invalid", "bad amount"),
            ("broken.csv", "unreadable", "broken quoting"),
        ],
    )


def test_history_load_rejects_warehouse_with_other_facts(stored, warehouse):
    with pytest.raises(FileExistsError, match="already holds facts"):
        load_history(stored.source, stored.places, warehouse)
    assert values(warehouse.facts) == [1, 2, 3, 3]


def test_history_load_quarantines_invalid_rows_and_is_idempotent(
    spark, stored, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        load_history(stored.source, stored.places, warehouse)
    assert values(warehouse.facts) == [7, 8, 9]
    assert values(warehouse.industries, "id") == ["311", "3111", "321"]
    assert values(warehouse.variants, "id") == [1]
    assert values(warehouse.log, "file_name") == ["2020-01.csv"]
    quarantined = warehouse.quarantined_rows.read().select("value", "reason", "n_rows")
    assert_same_rows(
        quarantined, [("x", "bad amount", 2), ("3", "place not located", 1)]
    )
