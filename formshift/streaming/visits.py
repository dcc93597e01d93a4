"""Migrate visit uploads as they arrive.

Uploaded files land in a folder; a streaming query applies the compiled rules
to each new file and appends the migrated rows to a Parquet table. The file
sink and the checkpoint make the output exactly-once: after a stop, a restart
from the same checkpoint neither loses nor repeats rows. The migration is a
pure projection, so the query keeps no state.

A second query keeps a keyed store of migrated visits current: each
micro-batch is merged into the store, and since merges are idempotent a batch
replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from formshift.plans.migrate import collect_rules, compile_rules, prepare_records, project_targets
from formshift.profile import Profile, study_profile


def migrate_stream(
    spark: SparkSession,
    source_folder: str,
    schema: T.StructType,
    rule_table: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    profile: Profile | None = None,
    keep=("record_id", "received_at"),
    output=None,
    glob: str = "*.parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming migration of Parquet uploads in ``source_folder``.

    Rules are compiled once against ``schema``; each micro-batch is projected
    and appended to ``sink_path``. With ``available_now`` the query processes
    what is there and stops; otherwise it keeps running.
    """
    profile = profile or study_profile()
    rules = collect_rules(rule_table, profile)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_folder)
    prepared = prepare_records(stream, profile)
    targets = compile_rules(rules, prepared.schema, profile)
    out = project_targets(prepared, targets, tuple(keep))
    if output is not None:
        out = out.select(*keep, *output)
    writer = (
        out.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def upsert_stream(
    spark: SparkSession,
    source_folder: str,
    schema: T.StructType,
    migrate,
    store,
    checkpoint_path: str,
    glob: str = "*.parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a keyed store current as uploads arrive.

    Each micro-batch of uploaded rows goes through ``migrate`` (a function of a
    DataFrame) and is merged into ``store`` (a
    :class:`formshift.operators.visits.VisitStore`): a newer submission
    replaces the stored row, older or repeated ones change nothing. Because a
    merge is idempotent, a batch replayed after a restart from the checkpoint
    leaves the store as it was, so the store ends exactly as if every row had
    been merged once.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    uploads = reader.parquet(source_folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(migrate(batch))

    writer = uploads.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
