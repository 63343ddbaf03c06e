"""Column contracts of delivered files, checked across a whole landing zone.

The checks work on header tables (one row per file and header field), so a
landing zone with many deliveries is validated by a few joins and grouped
aggregations over small tables, before any data is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.names import is_unnamed_col, normalize_name_col
from tidyspark.operators.recipes import DatasetSpec
from tidyspark.sources.landing import discover_files


def contract_table(spark: SparkSession, specs: Iterable[DatasetSpec]) -> DataFrame:
    """``(file_name, required)``: one row per dataset file and required column."""
    rows = [(s.file_name, r) for s in specs for r in s.required]
    return spark.createDataFrame(rows, "file_name string, required string")


def normalized_headers(census: DataFrame) -> DataFrame:
    """Header fields without placeholder columns, with their normalized name."""
    return census.where(~is_unnamed_col(F.col("column"))).withColumn(
        "normalized", normalize_name_col(F.col("column"))
    )


def check_required_columns(files: DataFrame, census: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each discovered file with a contract and each required column: is it supplied?

    Zero-byte files have no header and supply nothing.  ``(file_id,
    file_name, required, present)``.
    """
    supplied = normalized_headers(census).select("file_id", F.col("normalized").alias("required")).distinct()
    wanted = discover_files(files).join(contracts, "file_name").select("file_id", "file_name", "required")
    checked = wanted.join(supplied.withColumn("_present", F.lit(True)), ["file_id", "required"], "left")
    return checked.select(
        "file_id", "file_name", "required", F.coalesce("_present", F.lit(False)).alias("present")
    )


def validate_landing_contracts(files: DataFrame, census: DataFrame, contracts: DataFrame) -> DataFrame:
    """One verdict per discovered file: ``ok``, ``missing_columns`` or ``empty`` (zero bytes).

    ``(file_id, delivery, file_name, has_contract, missing, verdict)``;
    ``missing`` lists absent required names ascending.
    """
    checks = check_required_columns(files, census, contracts)
    per_file = checks.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.when(~F.col("present"), F.col("required")))).alias("_missing"),
        F.lit(True).alias("has_contract"),
    )
    joined = discover_files(files).join(per_file, "file_id", "left")
    missing = F.coalesce("_missing", F.array().cast("array<string>"))
    verdict = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return joined.select(
        "file_id", "delivery", "file_name",
        F.coalesce("has_contract", F.lit(False)).alias("has_contract"),
        missing.alias("missing"), verdict.alias("verdict"),
    )


def header_collisions(census: DataFrame) -> DataFrame:
    """Normalized names that two or more header positions of one file produce.

    Such a file cannot be stored.  ``(file_id, normalized, headers)``, the
    headers in position order; placeholder columns are ignored.
    """
    grouped = normalized_headers(census).groupBy("file_id", "normalized").agg(
        F.sort_array(F.collect_list(F.struct("position", "column"))).alias("_h")
    )
    return grouped.where(F.size("_h") >= 2).select(
        "file_id", "normalized", F.transform("_h", lambda h: h["column"]).alias("headers")
    )


def header_variants(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Schema drift: each file name's distinct header layouts across deliveries.

    ``(file_name, layout, deliveries, first_seen, last_seen)``; zero-byte
    files have no layout and are left out.
    """
    selected = discover_files(files).where(F.col("size_bytes") > 0).select("file_id", "file_name")
    stamped = files.select("file_id", "modified_at").join(selected, "file_id")
    with_layout = stamped.join(headers, "file_id")
    return with_layout.groupBy("file_name", F.col("header").alias("layout")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
