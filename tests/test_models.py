"""Evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest

from starload.models import queries
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.snapshots import read_rows

pytestmark = pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])


def read_series_points(folder):
    """Return the valid facts as ``{series key: {month number: mean value}}``."""
    grouped = defaultdict(lambda: defaultdict(list))
    for fact in by_hand.read_valid_facts(folder):
        grouped[fact.id_province, fact.id_seasonal, fact.id_naics][
            month_number(fact.date_sales)
        ].append(fact.value)
    return {
        series: {month: fmean(values) for month, values in months.items()}
        for series, months in grouped.items()
    }


def month_number(day):
    return day.year * 12 + day.month


def median_relative_error(pairs):
    return median(
        abs(estimate - actual) / actual
        for estimate, actual in pairs
        if actual and actual > 0
    )


@pytest.mark.parametrize("query", [queries.sales_forecast])
def test_forecast_beats_last_value_baseline(result, folder, snapshot):
    points = read_series_points(folder)
    cutoff = (
        max((month for months in points.values() for month in months), default=0) - 12
    )
    training = {
        series: sorted(month for month in months if month <= cutoff)
        for series, months in points.items()
    }
    assert_same_rows(
        [
            (*row[:3], month_number(row.sales_month), row.n_train, row.actual_value)
            for row in result.rows
        ],
        [
            (*series, month, len(months), points[series].get(month))
            for series, months in training.items()
            for month in range(cutoff + 1, cutoff + 13)
            if len(months) >= 24
        ],
    )
    assert all(math.isfinite(row.forecast_value) for row in result.rows)
    if snapshot == "sample":
        baseline = median_relative_error(
            (points[row[:3]][training[row[:3]][-1]], row.actual_value)
            for row in result.rows
        )
        assert (
            median_relative_error(
                (row.forecast_value, row.actual_value) for row in result.rows
            )
            < 0.5 * baseline
        )


@pytest.mark.parametrize("query", [queries.withheld_value_imputation])
def test_imputation_beats_series_mean_baseline(result, folder, snapshot):
    amounts_by_cell = defaultdict(set)
    for row in read_rows(folder, "source_observations"):
        if all(map(by_hand.present, by_hand.six_fields(row)[:5])):
            province_id = by_hand.province_key(row.dguid)
            cell = (
                by_hand.month(row.ref_date),
                province_id,
                row.seasonal_adjustment,
                by_hand.code(row.naics),
            )
            if None not in cell:
                amounts_by_cell[cell] |= {by_hand.amount(row.value or "")} - {None}
    training, targets = defaultdict(list), []
    for cell, amounts in amounts_by_cell.items():
        if amounts and (month_number(cell[0]) + cell[1]) % 17:
            training[cell[1:]].append(fmean(amounts))
        else:
            targets.append(
                (*cell, "test", fmean(amounts))
                if amounts
                else (*cell, "withheld", None)
            )
    assert_same_rows(
        [row[:6] for row in result.rows],
        [cell for cell in targets if cell[1:4] in training],
    )
    assert all(math.isfinite(row.estimated_value) for row in result.rows)
    if snapshot == "sample":
        baseline = median_relative_error(
            (fmean(training[row[1:4]]), row.actual_value) for row in result.rows
        )
        assert (
            median_relative_error(
                (row.estimated_value, row.actual_value) for row in result.rows
            )
            < 0.5 * baseline
        )


@pytest.mark.parametrize("query", [queries.seasonal_shape_clusters])
def test_clustering_beats_single_cluster_baseline(result, folder, snapshot):
    unadjusted_ids = [
        row.id
        for row in read_rows(folder, "dim_seasonal_adjustment")
        if row.name == "Unadjusted"
    ]
    profiles = {}
    for (province, variant, code), points in read_series_points(folder).items():
        by_month = [
            [value for month, value in points.items() if (month - 1) % 12 == index]
            for index in range(12)
        ]
        if (
            variant == min(unadjusted_ids)
            and all(by_month)
            and (level := fmean(map(median, by_month))) > 0
        ):
            profiles[province, code] = [median(values) / level for values in by_month]
    labels = {row[:2]: row.cluster_id for row in result.rows}

    def get_centroid(members):
        return list(map(fmean, zip(*(profiles[series] for series in members))))

    centroids = {
        label: get_centroid(series for series in profiles if labels[series] == label)
        for label in range(4)
    }
    expected = [
        (
            *series,
            profile.index(max(profile)) + 1,
            labels[series],
            math.dist(profile, centroids[labels[series]]),
        )
        for series, profile in profiles.items()
    ]
    assert_same_rows(result.rows, expected)
    if snapshot == "sample":
        global_centroid = get_centroid(profiles)
        total_sum_of_squares = sum(
            math.dist(profile, global_centroid) ** 2 for profile in profiles.values()
        )
        assert sum(row.distance**2 for row in result.rows) < 0.75 * total_sum_of_squares


@pytest.mark.parametrize("query", [queries.label_sector_suggestion])
def test_suggested_sectors_meet_accuracy_threshold(result, folder, snapshot):
    industries = read_rows(folder, "dim_naics")
    names = {row.name for row in industries}
    sectors = {row.id[:3] for row in industries if row.id and row.name}
    rows = map(by_hand.six_fields, read_rows(folder, "source_observations"))
    naics_counts = Counter(row[4] for row in by_hand.filter_complete_rows(rows))
    codes_by_label = defaultdict(list)
    for text, count in naics_counts.items():
        codes_by_label[by_hand.label(text)] += [by_hand.code(text)] * count
    expected = [
        (label, len(codes), min((code[:3] for code in codes if code), default=None))
        for label, codes in codes_by_label.items()
        if label not in names
    ]
    assert_same_rows([row[:3] for row in result.rows], expected)
    assert {row.suggested_sector for row in result.rows} <= sectors
    if snapshot == "sample":
        assert (
            fmean(
                row.suggested_sector == row.coded_sector
                for row in result.rows
                if row.coded_sector
            )
            > 0.8
        )
