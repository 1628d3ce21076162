"""Parse CSV uploads stored in a table (``path``, ``content``), each with its own header.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting. This module
parses each upload with regular expressions instead, in the JVM and without a shuffle. All quantifiers
are possessive, so matching takes linear time and constant stack space regardless of input length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import all_matches
from starload.operators.cleaning import missing_as_null
from starload.operators.columns import with_computed
from starload.schema import FEED_FIELDS, FEED_HEADERS

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_WELL_FORMED_CSV_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\r\n]{_FIELD_PATTERN})*+\z"
_FIRST_RECORD_PATTERN = (
    rf"\A[\r\n]*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:[\r\n]|\z)"
)
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add ``header`` (the column names in the first record) and ``absent_fields`` (the missing feed fields)."""
    content = F.col("content")
    first_record = F.col("first_record")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    header_names = F.when(
        first_record != "", F.transform(_fields(first_record), _unquote)
    ).otherwise(F.array())
    missing_checks = {
        field: ~F.array_contains("header", name) for field, name in FEED_HEADERS.items()
    }
    return (
        uploads.select("path", without_bom.alias("content"))
        .withColumn("first_record", F.regexp_extract(content, _FIRST_RECORD_PATTERN, 1))
        .transform(with_computed, header=header_names)
        .withColumn("absent_fields", all_matches(missing_checks))
    )


def _with_read_error(uploads: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the read error, or null if the file is readable."""
    read_error = F.when(
        ~F.col("content").rlike(_WELL_FORMED_CSV_PATTERN), "broken quoting"
    ).when(
        F.col("absent_fields") != "", F.concat(F.lit("header lacks "), "absent_fields")
    )
    return _with_header(uploads).withColumn("problem", read_error)


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its missing feed fields and counts of extra and duplicate columns."""
    n_columns = F.size("header")
    extra_columns = F.filter("header", lambda name: ~name.isin(*FEED_HEADERS.values()))
    return _with_header(uploads).select(
        "path",
        n_columns.alias("n_columns"),
        "absent_fields",
        F.size(extra_columns).alias("n_other"),
        (n_columns - F.size(F.array_distinct("header"))).alias("n_repeated"),
        (F.col("absent_fields") == "").alias("header_ok"),
    )


def find_unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that :func:`scan_uploads` skips, with the read error in ``problem``."""
    return (
        _with_read_error(uploads)
        .select("path", "problem")
        .filter(F.col("problem").isNotNull())
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Extract the six feed fields from every data record by header name and unquote them.

    An upload without data records yields one row with ``is_record`` false, and with ``problem`` set
    if it is unreadable, so a single pass accounts for every upload.
    """
    records = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    positions = F.array(
        *(
            F.array_position("header", name).cast("int")
            for name in FEED_HEADERS.values()
        )
    )
    field_exprs = {
        field: _unquote(F.try_element_at("fields", F.col("positions")[index]))
        for index, field in enumerate(FEED_FIELDS)
    }
    return (
        _with_read_error(uploads)
        .withColumn("records", F.when(F.col("problem").isNull(), records))
        .select("path", "problem", positions.alias("positions"), "records")
        .withColumn(
            "record", F.explode_outer(F.slice("records", 2, F.array_size("records")))
        )
        .withColumn("fields", _fields(F.col("record")))
        .transform(with_computed, **field_exprs)
        .select(
            "path",
            "problem",
            F.col("record").isNotNull().alias("is_record"),
            *FEED_FIELDS,
        )
    )


def scan_uploads(uploads: DataFrame) -> DataFrame:
    """Return ``path`` and the feed fields for each data record in the readable uploads; missing values are null."""
    return missing_as_null(
        parse_upload_records(uploads).filter("is_record").select("path", *FEED_FIELDS)
    )
