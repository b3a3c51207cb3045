"""Data quality audits of the loaded readings."""

from pyspark.sql import DataFrame, SparkSession

from airledger.networks import NSW, QLD
from airledger.operators import quality
from airledger.plans.inputs import (
    DUST,
    PARTICLES,
    union_network_results,
    read_raw_lines,
    readings,
    load_non_null_readings,
)
from airledger.session import new_scratch_path
from airledger.sources.store import save_table


def validate_timestamps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows from both networks whose date or time cannot be parsed, recording the reason."""
    invalid_df = union_network_results(
        lambda network: quality.unreadable_lines(
            read_raw_lines(spark, data_dir, network), network
        )
    )
    return save_table(
        invalid_df,
        f"{output or new_scratch_path(spark, 'timestamp-audit')}/unreadable_lines",
    )


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and physically impossible raw values per station. The reports silently keep these values."""
    return union_network_results(
        lambda network: quality.count_by_range_status(
            read_raw_lines(spark, data_dir, network)
        )
    )


def data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly completeness per QLD station and dust measure, to show which statistics rely on sparse data."""
    return quality.data_capture(readings(spark, data_dir, QLD, DUST), DUST)


def record_gaps(spark: SparkSession, data_dir: str, measure: str = "pm10") -> DataFrame:
    """Find the intervals in which a QLD station has no value for ``measure``."""
    return quality.record_gaps(
        load_non_null_readings(spark, data_dir, QLD, [measure]), measure
    )


def repeated_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NSW station timestamps loaded more than once, as exact duplicates or with conflicting values."""
    return quality.find_duplicate_timestamps(read_raw_lines(spark, data_dir, NSW), NSW)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a QLD particle or temperature sensor reports a constant value."""
    measures = [*PARTICLES, "air_temp"]
    return quality.stuck_sensor_runs(
        load_non_null_readings(spark, data_dir, QLD, measures, keep=["file_id"]),
        measures,
    )
