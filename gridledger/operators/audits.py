"""Data quality checks of each decoded report for internal consistency and against its file name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.columns import evaluate_once
from gridledger.functions.dates import date_from_name
from gridledger.functions.names import canonical_file_name
from gridledger.functions.text import is_total, number
from gridledger.layout import (
    AREA_FIELDS,
    AREA_MEASURES,
    CAPACITIES,
    PLANT_MEASURES,
    STANDARD,
    ReportLayout,
)
from gridledger.operators import extraction
from gridledger.operators.outlines import build_report_outlines
from gridledger.operators.sheets import cast_numeric_fields

# Reported values that differ by less than this many MW are treated as equal.
TOLERANCE = 0.01


def check_report_dates(
    cells: DataFrame, renamed_files: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Validate each file name against its sheet dates. The file date should be one day after the report date."""
    expected_date = F.date_add(F.coalesce("plant_date", "area_date"), 1)
    finding = (
        F.when(expected_date.isNull(), "undated")
        .when(F.col("plant_date") != F.col("area_date"), "sheets_differ")
        .when(F.col("file_date") == expected_date, "ok")
        .otherwise("misnamed")
    )
    suggested_name = F.when(
        F.col("finding") == "misnamed",
        canonical_file_name(expected_date, "original_name"),
    )
    return (
        build_report_outlines(cells, layout)
        .join(
            renamed_files.select(
                "file_id",
                "original_name",
                date_from_name("file_name").alias("file_date"),
            ),
            "file_id",
        )
        .withColumn("finding", finding)
        .select(
            "file_id",
            "file_date",
            "area_date",
            "plant_date",
            "finding",
            suggested_name.alias("suggested_name"),
        )
    )


def untyped_plant_records(
    cells: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Return raw plant records with a count of the non-null measures that cannot be parsed as numbers."""
    records = extraction.plant_records(
        cells, layout.plants, typed=False
    ).withColumnRenamed("report_date", "date_text")
    parse_failures = [
        (F.col(name).isNotNull() & number(name).isNull()).cast("int")
        for name in PLANT_MEASURES
    ]
    return records.withColumn("unreadable_measures", sum(parse_failures))


def reconcile_subtotals(cells: DataFrame, layout: ReportLayout = STANDARD) -> DataFrame:
    """Compare each reported subtotal with the sum of the stations listed since the previous subtotal."""
    table = extraction.station_table(cells, layout.stations)
    rows = cast_numeric_fields(
        extraction.extract_station_list(table, layout.stations), CAPACITIES
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_subtotal = F.col("label").isNotNull()
    is_station = ~is_subtotal & ~is_total("power_station")
    measures = {name.removesuffix("_capacity"): F.col(name) for name in CAPACITIES}
    sections = (
        rows.withColumn("section", F.count("label").over(preceding_window))
        .groupBy("file_id", "section")
        .agg(
            F.max("row_idx").alias("row_idx"),
            F.max("label").alias("area"),
            F.count_if(is_station).alias("stations"),
            *[
                F.max(F.when(is_subtotal, col)).alias(f"stated_{name}")
                for name, col in measures.items()
            ],
            *[
                F.zeroifnull(F.sum(F.when(is_station, col))).alias(f"summed_{name}")
                for name, col in measures.items()
            ],
        )
    )
    installed_ok, present_ok = [
        F.abs(F.col(f"stated_{name}") - F.col(f"summed_{name}")) < TOLERANCE
        for name in measures
    ]
    is_reconciled = F.coalesce(installed_ok & present_ok, F.lit(False))
    return (
        sections.filter("area IS NOT NULL")
        .drop("section")
        .withColumn("agrees", is_reconciled)
    )


def check_load_shed(area_rows: DataFrame) -> DataFrame:
    """Return area rows whose demand, supply and reported load shed are incomplete or inconsistent."""
    finding = (
        F.when(F.col("demand").isNull() | F.col("supply").isNull(), "incomplete")
        .when(F.least(*AREA_MEASURES) < 0, "negative")
        .when(F.col("supply") > F.col("demand"), "oversupplied")
        .when(
            F.abs(F.col("demand") - F.col("supply") - F.col("load_shed")) >= TOLERANCE,
            "unbalanced",
        )
    )
    rows = area_rows.select(
        evaluate_once(
            F.struct("file_id", "row_idx", "report_date", *AREA_FIELDS)
        ).alias("row")
    )
    return (
        rows.select("row.*")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )
