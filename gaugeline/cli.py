"""Command-line interface to run the sensor readings job, maintain its savepoints, or run a built-in job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.functions.clock import EPOCH, timestamp_ntz_lit
from gaugeline.jobs import backfill, compaction, maintenance
from gaugeline.operators import cleanup, entries
from gaugeline.plans.catalog import JOBS
from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.output import OutputLog
from gaugeline.sources.queues import QUEUE_FORMATS, MessageQueue
from gaugeline.sources.savepoints import SavepointStore, SavepointNotFoundError
from gaugeline.sources.tables import create_empty_df
from gaugeline.streaming import jobs
from gaugeline.streaming.averagers import Averager, TimestampedAverager
from gaugeline.streaming.query import CHECKPOINT_INTERVAL
from gaugeline.streaming.slices import BATCH_BYTES_SETTING
from gaugeline.streaming.state import JobState


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("gaugeline").getOrCreate()
    try:
        options.run(spark, options)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        SavepointNotFoundError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Filter, average and enrich messages from both queues. Creates a checkpoint or resumes from an existing one."""
    queue_dfs = [queue.stream() for queue in _build_queues(spark, options)]
    state = JobState.open(
        TimestampedAverager(),
        Folder(spark, options.checkpoint_dir),
        **_get_setup_options(options),
    )
    output = Folder(spark, options.output)
    quarantine = Folder(spark, options.quarantine)
    log = (
        OutputLog(Folder(spark, options.log), jobs.JOB_LOG_SCHEMA)
        if options.log
        else None
    )
    results_sink = (
        jobs.build_daily_message_output(output)
        if options.daily
        else jobs.build_message_output(output)
    )
    job = jobs.build_message_job(
        state, results_sink, jobs.build_quarantine_output(quarantine), *queue_dfs, log
    )
    with session_settings(
        spark, {BATCH_BYTES_SETTING: options.batch_bytes} if options.batch_bytes else {}
    ):
        if options.drain:
            job.drain()
        else:
            job.start(options.interval).awaitTermination()


def run_savepoint(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a savepoint from a streaming job's last committed state. Safe while the job is running."""
    state = JobState.existing(Averager(), Folder(spark, options.checkpoint_dir))
    savepoint = state.take_savepoint(
        SavepointStore(Folder(spark, options.savepoint_dir))
    )
    _print_report(
        savepoint_id=savepoint.id,
        location=savepoint.folder.path,
        last_arrival=savepoint.last_arrival,
    )


def run_gc(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of a savepoint without the state of retired sensors."""
    savepoint, checkpoint = maintenance.clean_savepoint(
        _load_deny_list(spark, options),
        options.checkpoint_dir,
        options.savepoint_dir,
        options.savepoint_id,
        options.carry_config,
    )
    _print_report(
        savepoint_id=savepoint.id,
        location=savepoint.folder.path,
        checkpoint_dir=checkpoint.path,
    )


def run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the sensors in a savepoint that would cause problems on restore, grouped by problem type."""
    store = SavepointStore(Folder(spark, options.savepoint_dir))
    savepoint = store.load(options.savepoint_id)
    _print_report(
        **dict(
            sorted(
                entries.audit(savepoint.entries()).groupBy("problem").count().collect()
            )
        )
    )
    if options.repair:
        repaired = maintenance.repair(savepoint, store)
        _print_report(savepoint_id=repaired.id, location=repaired.folder.path)


def run_restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore a savepoint into a new checkpoint that the stream can resume from."""
    savepoint = SavepointStore(Folder(spark, options.savepoint_dir)).load(
        options.savepoint_id
    )
    checkpoint = Folder(spark, options.checkpoint_dir)
    JobState.resume(
        Averager(),
        checkpoint,
        savepoint,
        options.cutover,
        **_get_setup_options(options),
    )
    _print_report(checkpoint_dir=checkpoint.path)


def run_reannounce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay the sensor configs that cleanup removed from the averager, ahead of all new input."""
    state = JobState.existing(Averager(), Folder(spark, options.checkpoint_dir))
    entries_missing_config = state.processor.to_entries(
        state.read().where(f"{schemas.AVERAGER_CONFIG} IS NULL")
    )
    messages = cleanup.build_config_replay_messages(
        entries_missing_config,
        create_empty_df(spark, schemas.DENY_LIST_SCHEMA),
        timestamp_ntz_lit(state.cutover or EPOCH),
    )
    target = Folder(spark, options.sensors) / f"reannounced-{state.checkpoint.job_id()}"
    with target.staged() as staging:
        messages.write.parquet(staging.path)
    _print_report(location=target.path)


def run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the completed daily partitions of a stream's output. Safe while the job is running."""
    _print_report(
        days=",".join(
            compaction.compact(
                jobs.build_daily_message_output(Folder(spark, options.output))
            )
        )
    )


def run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the streaming job's logic in batch over the full backlog of both queues, overwriting existing output."""
    queue_dfs = [queue.backlog() for queue in _build_queues(spark, options)]
    output = backfill.daily_messages_table(Folder(spark, options.output))
    quarantine = backfill.quarantine_table(Folder(spark, options.quarantine))
    backfill.publish_messages(backfill.decode_queues(*queue_dfs), output, quarantine)
    _print_report(output=output.location(), quarantine=quarantine.location())


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables and write the result as Parquet."""
    JOBS[options.job](spark, options.data_dir).write.parquet(options.output)
    _print_report(output=options.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., None], **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=True,
                type=_require_non_empty,
                help=help_text,
            )
        return subparser

    io_options = {
        "readings": "the queue of reading messages",
        "sensors": "the queue of sensor messages",
        "output": "the folder for results",
        "quarantine": "the folder for invalid messages",
    }
    savepoint_options = {
        "savepoint_dir": "the folder of savepoints",
        "savepoint_id": "the savepoint to load",
    }

    stream = add_command(
        "stream",
        run_stream,
        checkpoint_dir="where state and input positions are kept",
        **io_options,
    )
    stream.add_argument(
        "--interval",
        default=CHECKPOINT_INTERVAL,
        help="time between checkpoints (%(default)s)",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="how much of a backlog to commit at a time (grows with it)",
    )
    stream.add_argument(
        "--drain", action="store_true", help="stop once the queues hold nothing new"
    )
    stream.add_argument(
        "--daily",
        action="store_true",
        help="publish to one folder per day, which allows compaction",
    )
    stream.add_argument(
        "--log", help="a folder for a line on each update and each invalid message"
    )
    _add_setup_options(stream)

    add_command(
        "compact", run_compact, output="the results of a stream that runs with --daily"
    )

    add_command(
        "savepoint",
        run_savepoint,
        checkpoint_dir="the job's checkpoint",
        savepoint_dir=savepoint_options["savepoint_dir"],
    )

    gc = add_command(
        "gc",
        run_gc,
        checkpoint_dir="the folder in which to pick a place for the next checkpoint",
        **savepoint_options,
    )
    gc.add_argument(
        "--deny-list", help="a Parquet table with the sensor_id of each retired sensor"
    )
    gc.add_argument(
        "--retire",
        action="append",
        default=[],
        metavar="ID",
        help="one more retired sensor",
    )
    gc.add_argument(
        "--carry-config",
        action="store_true",
        help="keep the averager's copy of the settings",
    )

    audit = add_command("audit", run_audit, **savepoint_options)
    audit.add_argument(
        "--repair", action="store_true", help="also write a repaired copy"
    )

    restore = add_command(
        "restore",
        run_restore,
        checkpoint_dir="an unused folder for the new checkpoint",
        **savepoint_options,
    )
    restore.add_argument(
        "--cutover",
        type=_parse_utc_datetime,
        help="the first arrival to take, if no positions were saved",
    )
    _add_setup_options(restore)

    add_command(
        "reannounce",
        run_reannounce,
        checkpoint_dir="a restored checkpoint",
        sensors="its Parquet sensor queue",
    )

    for subparser in (stream, add_command("backfill", run_backfill, **io_options)):
        subparser.add_argument(
            "--queue-format",
            choices=QUEUE_FORMATS,
            default="parquet",
            help="(%(default)s)",
        )

    job = add_command(
        "run",
        run_job,
        data_dir="the folder of input tables",
        output="a new folder for the result",
    )
    job.add_argument(
        "job", choices=JOBS, metavar="JOB", help=f"one of: {', '.join(JOBS)}"
    )
    return parser


def _add_setup_options(parser: argparse.ArgumentParser) -> None:
    setup = parser.add_argument_group(
        "setup", "These count only when a checkpoint is set up."
    )
    setup.add_argument(
        "--parallelism",
        type=int,
        help="the number of shuffle partitions (the session's)",
    )
    setup.add_argument(
        "--stamp-arrival",
        action="store_true",
        help="take arrival from the clock, not the queues",
    )


def _build_queues(
    spark: SparkSession, options: argparse.Namespace
) -> list[MessageQueue]:
    return [
        MessageQueue(Folder(spark, path), options.queue_format)
        for path in (options.readings, options.sensors)
    ]


def _get_setup_options(options: argparse.Namespace) -> dict[str, object]:
    return {"parallelism": options.parallelism, "stamped": options.stamp_arrival}


def _load_deny_list(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    retired_df = spark.createDataFrame(
        [(sensor_id, None) for sensor_id in options.retire], schemas.DENY_LIST_SCHEMA
    )
    return (
        retired_df.union(
            spark.read.schema(schemas.DENY_LIST_SCHEMA).parquet(options.deny_list)
        )
        if options.deny_list
        else retired_df
    )


def _require_non_empty(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _print_report(**fields: object) -> None:
    for name, value in fields.items():
        print(f"{name}: {value}")
