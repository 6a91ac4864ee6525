"""Jobs that prefilter and slim raw rail extracts, and quarantine invalid records."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import collect_distinct_dates
from straphanger.formats import PIPE_SEPARATED
from straphanger.landing_layout import parse_extract_date_string
from straphanger.operators import cleaning
from straphanger.operators.assembly import with_line_codes
from straphanger.operators.quality import find_invalid_rows
from straphanger.scratch import scratch_space
from straphanger.session import run_jobs_concurrently
from straphanger.settings import TOTAL_CARD_TYPE, DEFAULT_RULES, RAIL, CleaningRules
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sinks.text_files import write_lines
from straphanger.sources.delimited import ScanResult
from straphanger.sources.text_files import TextFiles, find_files

# Columns of a slim rail extract, by canonical name and in output order.
SLIM_COLUMNS = (
    "stop",
    "departure",
    "direction",
    "trip_key",
    "line_name",
    "origin",
    "destination",
    "seq",
    "capacity",
    "occupancy_range",
)


def prefilter_rail_extracts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    marker: str = TOTAL_CARD_TYPE,
    feed: str = RAIL,
) -> list[str]:
    """Copy each rail extract, keeping only its header and the lines that contain ``marker``.

    Lines are not parsed and their order is preserved. The output directory is a valid build input,
    and a rerun overwrites its extracts. Returns the paths of the extracts that were read.
    """
    all_files = find_files(spark, input_dir).items()
    extracts = {
        path: uris for path, uris in all_files if parse_extract_date_string(path, feed)
    }
    files = TextFiles(spark, extracts)
    # Headers containing the marker are kept as matches. Others get a null position and sort first.
    has_marker = F.col("line_text").contains(marker)
    headers_df = files.headers.withColumnRenamed("header", "line_text").filter(
        ~has_marker
    )
    matches_df = files.lines().filter(has_marker).drop("header")
    output_df = matches_df.unionByName(headers_df, allowMissingColumns=True)
    with scratch_space(spark) as scratch:
        write_lines(scratch.save(output_df), output_dir, ["src_pos"])
    return list(extracts)


def to_slim_rail_rows(
    extract_df: DataFrame,
    line_codes_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Project a rail extract's total rows to the slim schema, applying defaults and line codes."""
    df = cleaning.fill_defaults(RAIL, cleaning.get_rail_total_rows(extract_df, rules))
    df = with_line_codes(df, line_codes_df).withColumns(
        {"line_name": F.col("line"), "departure": cleaning.departure_time_expr()}
    )
    return df.select("file_date", *SLIM_COLUMNS).withColumnsRenamed(
        cleaning.SOURCE_COLUMNS[RAIL]
    )


def _collect_file_dates(extract_df: DataFrame) -> list[tuple]:
    return [(day,) for day in collect_distinct_dates(extract_df, "file_date")]


def write_slim_rail_extracts(
    extract_df: DataFrame,
    line_codes_df: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one slim, pipe-separated extract per day and return the full output table."""
    slim_df = to_slim_rail_rows(extract_df, line_codes_df, rules)
    table = PartitionedTable(
        extract_df.sparkSession, output_dir, ["file_date"], PIPE_SEPARATED
    )
    uppercase_names = {
        name: name.upper() for name in slim_df.columns if name != "file_date"
    }
    table.replace(
        slim_df.withColumnsRenamed(uppercase_names), _collect_file_dates(extract_df)
    )
    return table.read(slim_df.schema)


def quarantine_faulty_rows(
    extracts: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Quarantine invalid rows as is with their validation errors, and return one row per error.

    Each mode has its own quarantine table. Revalidating a day overwrites that day's partition.
    """
    spark = next(iter(extracts.values())).sparkSession

    def quarantine_mode(mode: str) -> DataFrame:
        invalid_df = find_invalid_rows(mode, extracts[mode])
        table = PartitionedTable(spark, f"{output_dir}/{mode}", ["file_date"])
        table.replace(invalid_df, _collect_file_dates(extracts[mode]))
        return table.read(invalid_df.schema).select(
            F.lit(mode).alias("mode"),
            "src_pos",
            F.explode("faults").alias("fault"),
            "file_date",
        )

    reports = run_jobs_concurrently(
        spark, *[partial(quarantine_mode, mode) for mode in extracts]
    )
    return reduce(DataFrame.union, reports)


def quarantine_rejects(scan: ScanResult, output_dir: str) -> DataFrame:
    """Write a scan's rejects, with source file and reason, and return its parsed rows."""
    scan.rejects.write.parquet(f"{output_dir}/rejects", mode="overwrite")
    return scan.rows
