"""Measures for a two-page sales dashboard, pre-aggregated into one small table for a BI tool to filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.measures import first_match, safe_ratio
from starload.functions.months import month_number
from starload.functions.text import amount, industry_sector
from starload.operators.facts import monthly_points
from starload.operators.hierarchy import leaf_codes, sibling_totals
from starload.operators.keys import select_dimension_ids, select_dimension_names
from starload.schema import Star
from starload.scratch import ScratchDirectory, pin

_YEAR_VARIANT_KEY = ["sales_year", "id_seasonal"]
# Each tile's grouping column within a year. The headline tile aggregates the whole year.
_TILE_COLUMNS = {"trend": "sales_month", "map": "id_province", "ranking": "sector"}


def compute_page_measures(star: Star) -> DataFrame:
    """Compute the dashboard measures, with one row per year, variant and tile item.

    The ``main`` page has the ``headline``, the monthly ``trend`` and the province ``map``; the
    ``sectors`` page has the ``ranking``, with each sector's best-selling leaf industry as its caption.

    Totals do not double-count repeated loads or nested codes. ``growth`` is like-for-like: for each
    province and sector it compares only months with values in both years, so that a partial year
    or a month that was never loaded does not appear as a decline.
    """
    matched_facts = star.facts.join(
        select_dimension_ids(star.provinces, "id_province"), "id_province", "left_semi"
    )
    # Materialize the points because they are read several times. Only the small result is kept afterwards.
    with ScratchDirectory(star.facts.sparkSession) as scratch:
        return pin(
            _compute_tile_measures(
                scratch.pin(
                    monthly_points(matched_facts).join(
                        select_dimension_ids(star.industries, "id_naics"), "id_naics"
                    )
                ),
                star,
            )
        )


def _compute_tile_measures(points: DataFrame, star: Star) -> DataFrame:
    codes = select_dimension_ids(star.industries, "id_naics")
    value = F.col("value")
    prior_year_value = F.col("year_ago")
    total_value = F.col("total_value")
    series_window = Window.partitionBy("id_seasonal", "id_province", "sector").orderBy(
        month_number(F.col("sales_month"))
    )
    tile = first_match(
        {name: F.grouping(column) == 0 for name, column in _TILE_COLUMNS.items()}
    )
    tile_window = Window.partitionBy(*_YEAR_VARIANT_KEY, "tile")
    return (
        sibling_totals(points, codes)
        .filter(F.col("parent").isNull())
        .groupBy("id_seasonal", *_TILE_COLUMNS.values())
        .agg(F.sum("points_value").alias("value"))
        .withColumns(
            {
                "sales_year": F.year("sales_month"),
                "year_ago": F.max(value).over(series_window.rangeBetween(-12, -12)),
            }
        )
        .groupingSets(
            [
                _YEAR_VARIANT_KEY,
                *([*_YEAR_VARIANT_KEY, column] for column in _TILE_COLUMNS.values()),
            ],
            *_YEAR_VARIANT_KEY,
            *_TILE_COLUMNS.values(),
        )
        .agg(
            F.coalesce(tile, F.lit("headline")).alias("tile"),
            F.sum(value).alias("total_value"),
            safe_ratio(F.sum(value - prior_year_value), F.sum(prior_year_value)).alias(
                "growth"
            ),
        )
        .join(
            select_dimension_names(star.variants, "id_seasonal", "variant"),
            "id_seasonal",
        )
        .join(
            select_dimension_names(
                star.provinces, "id_province", "province", "latitude", "longitude"
            ),
            "id_province",
            "left",
        )
        .join(
            _get_top_industries(points, star.industries),
            [*_YEAR_VARIANT_KEY, "sector"],
            "left",
        )
        .select(
            F.when(F.col("tile") == "ranking", "sectors")
            .otherwise("main")
            .alias("page"),
            "tile",
            *_YEAR_VARIANT_KEY,
            "variant",
            "sales_month",
            "id_province",
            "province",
            amount(F.col("latitude")).alias("latitude"),
            amount(F.col("longitude")).alias("longitude"),
            "sector",
            "leading_industry",
            total_value,
            safe_ratio(total_value, F.sum(total_value).over(tile_window)).alias(
                "share"
            ),
            F.rank().over(tile_window.orderBy(total_value.desc())).alias("sales_rank"),
            "growth",
        )
    )


def _get_top_industries(points: DataFrame, industries: DataFrame) -> DataFrame:
    """Return the best-selling leaf industry per year, variant and sector, breaking ties by lowest code.

    Aggregate codes are excluded because they would outrank their children and are not specific industries.
    """
    return (
        points.groupBy(
            F.year("sales_month").alias("sales_year"), "id_seasonal", "id_naics"
        )
        .agg((-F.sum("value")).alias("deficit"))
        .join(
            leaf_codes(select_dimension_ids(industries, "id_naics")),
            "id_naics",
            "left_semi",
        )
        .groupBy(*_YEAR_VARIANT_KEY, industry_sector(F.col("id_naics")).alias("sector"))
        .agg(F.min(F.struct("deficit", "id_naics"))["id_naics"].alias("id_naics"))
        .join(
            select_dimension_names(industries, "id_naics", "leading_industry"),
            "id_naics",
        )
    )
