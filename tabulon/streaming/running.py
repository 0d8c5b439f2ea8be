"""Sources, sinks and query lifecycle management shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tabulon.sources.lines import scan_lines
from tabulon.sources.paths import is_file
from tabulon.sources.records import bad_lines
from tabulon.sources.scratch import scratch_scope
from tabulon.sources.stored import KeyedTable
from tabulon.sources.tables import SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        max_files: Maximum number of files per micro-batch, which bounds the work lost on failure.
        interval: Processing-time trigger interval, such as `5 minutes`. If None, the query stops after
            processing all available input.
    """

    max_files: int = 10_000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def _build_stream_reader(spark: SparkSession, pace: TriggerConfig) -> DataStreamReader:
    # By default Spark silently skips files with a timestamp over a week older than the newest it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=pace.max_files, maxFileAge="36500d"
    )


def stream_lines(
    spark: SparkSession, path: str, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Stream text files from a directory as `(file_name, line)` rows."""
    return scan_lines(spark, _build_stream_reader(spark, pace), path)


def stream_rows(
    spark: SparkSession,
    path: str,
    table_name: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of `table_name`."""
    if is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob matching only that file.
        parent_dir, sep, file_name = str(path).rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    return (
        _build_stream_reader(spark, pace).schema(SCHEMAS[table_name]).parquet(str(path))
    )


def build_file_sink(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Build a file sink that appends each row exactly once, as seen by Spark when reading the whole directory."""
    return df.writeStream.format(file_format).options(
        path=str(path), checkpointLocation=f"{path}/_checkpoint"
    )


def quarantine(parsed: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a sink that quarantines malformed lines, which would otherwise fail the query or be silently dropped."""
    return build_file_sink(bad_lines(parsed), f"{output_path}/quarantine")


def build_foreach_batch_sink(
    df: DataFrame, output_path: str, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a sink that calls `process_batch` with each micro-batch and a label that is stable across retries."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    return df.writeStream.option(
        "checkpointLocation", f"{output_path}/checkpoint"
    ).foreachBatch(run_batch)


def build_upsert_sink(
    totals: DataFrame,
    output_path: str,
    table: KeyedTable,
    publish: Callable[[str], None] | None = None,
) -> DataStreamWriter:
    """Build a sink that upserts each micro-batch's updated totals, then calls `publish`, if given, with its label."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # The batch was written before a restart, but Spark commits its state only when the rows are evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)
        if publish:
            publish(label)

    return build_foreach_batch_sink(totals, output_path, upsert_batch).outputMode(
        "update"
    )


def run_streams(
    *sinks: DataStreamWriter, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> None:
    """Run one query per sink concurrently until all terminate. If one fails, stop the others and raise."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    active_queries = []
    try:
        for sink in sinks:
            active_queries.append(sink.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
