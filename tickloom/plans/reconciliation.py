"""Reconcile another system's published conversion, which has no row ids, with a recomputed one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.functions.times import parse_time_strict
from tickloom.functions.values import nan_to_null
from tickloom.fx.conversion import convert_prices
from tickloom.plans.conversion_job import ConversionFiles, read_inputs
from tickloom.plans.results import JobResult
from tickloom.sources.csv_files import write_csv
from tickloom.sources.readers import read_csv_columns
from tickloom.sources.scratch import materialize

MISMATCHES_TABLE = "rate_disagreements"
MATCHING = "agreeing"
_DIFFERENCE_TYPES = "missing", "surplus", "changed"


def reconcile(
    spark: SparkSession,
    input_folder: str,
    published_csv: str,
    output_folder: str,
    files: ConversionFiles = ConversionFiles(),
) -> JobResult:
    """Recompute the conversion and export every price group that differs from the published CSV.

    The findings count the matching groups and each difference type. A run is valid if all match.
    """
    published = read_published(spark, published_csv)
    recomputed = convert_prices(*read_inputs(spark, input_folder, files))
    comparison = compare_conversions(published, recomputed)
    observation = Observation()
    status = F.coalesce("difference", F.lit(MATCHING))
    count_exprs = {
        kind: F.count_if(status == kind).alias(kind)
        for kind in (MATCHING, *_DIFFERENCE_TYPES)
    }
    mismatches = comparison.observe(observation, *count_exprs.values()).where(
        status != MATCHING
    )
    mismatches = materialize(mismatches, "disagreements")
    findings = {kind: observation.get.get(kind, 0) for kind in count_exprs}
    path = write_csv(mismatches, output_folder, MISMATCHES_TABLE)
    all_match = not any(findings[kind] for kind in _DIFFERENCE_TYPES)
    return JobResult(published, mismatches, path, findings, all_match).record()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read `timestamp` (as `ts`), `ccy_pair`, `price` and `new_price` from a CSV with a header.

    Columns may be in any order, and extra ones are ignored. An unparseable timestamp or number
    fails the job.
    """
    numeric_columns = "price", "new_price"
    string_fields = [
        StructField(name, StringType())
        for name in ("timestamp", "ccy_pair", *numeric_columns)
    ]
    return read_csv_columns(spark, path, StructType(string_fields)).select(
        parse_time_strict("timestamp").alias("ts"),
        "ccy_pair",
        *(
            nan_to_null(F.col(name).cast("double")).alias(name)
            for name in numeric_columns
        ),
    )


def compare_conversions(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare both sides' row count and maximum `new_price` per timestamp, pair and price.

    `difference` is 'missing' if fewer rows were published, 'surplus' if more were, 'changed' if
    only the prices differ, and null otherwise. The comparison is null-safe, and an empty pair is
    treated as null because CSV cannot distinguish them. Both sides are counted in one aggregation,
    so duplicate rows cause no join fan-out.
    """

    def tag_source(df: DataFrame, is_published: bool) -> DataFrame:
        pair = F.nullif("ccy_pair", F.lit("")).alias("ccy_pair")
        return df.select(
            "ts", pair, "price", "new_price", F.lit(is_published).alias("theirs")
        )

    key_columns = ("ts", "ccy_pair", "price")
    new_price = F.col("new_price")
    source_filters = {"published": F.col("theirs"), "fresh": ~F.col("theirs")}
    groups = (
        tag_source(published, True)
        .union(tag_source(recomputed, False))
        .groupBy(*key_columns)
        .agg(
            *(
                F.count_if(condition).alias(f"{name}_rows")
                for name, condition in source_filters.items()
            ),
            *(
                F.max(F.when(condition, new_price)).alias(f"{name}_price")
                for name, condition in source_filters.items()
            ),
        )
    )
    row_count_diff = F.col("published_rows") - F.col("fresh_rows")
    is_changed = ~F.col("published_price").eqNullSafe(F.col("fresh_price"))
    difference = F.when(row_count_diff < 0, "missing").when(
        row_count_diff > 0, "surplus"
    )
    difference = difference.when(is_changed, "changed").alias("difference")
    return groups.select(*key_columns, difference, *groups.drop(*key_columns).columns)
