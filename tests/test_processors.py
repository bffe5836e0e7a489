"""Each processor matches a pure-Python reference, regardless of step boundaries and hot-sensor segmentation."""

import math
from collections import defaultdict, namedtuple
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions.clock import from_epoch_micros
from gaugeline.operators.skew import SEGMENT_ROWS_SETTING
from gaugeline.schemas import LISTING, READING, UPDATE
from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.output import OutputLog
from gaugeline.sources.queues import read_queue
from gaugeline.streaming import jobs
from gaugeline.streaming.alerts import SilenceAlerts, SpikeAlerts
from gaugeline.streaming.averagers import Averager, ExpiringAverager, PerUnitAverager
from gaugeline.streaming.events import EVENT_SCHEMA, EVENT_KIND_BY_FEED
from gaugeline.streaming.gate import EnabledSensorFilter
from gaugeline.streaming.holding import BufferingAverager
from gaugeline.streaming.redeliveries import RedeliveryFilter
from gaugeline.streaming.slices import BATCH_BYTES_SETTING
from gaugeline.streaming.state import JobState
from tests.support import assert_same_rows, at, enqueue, rows_of

Event = namedtuple(
    "Event",
    "kind seq arrived sensor_id timestamp_ms raw_value sensor_name enabled unit",
    defaults=[None] * 5,
)
LIMIT = 4
SPAN = timedelta(microseconds=LIMIT)


def generate_random_events(rng, kinds):
    """Generate events in arrival order for many low-volume sensors and three bursty hot sensors."""
    events = []
    for seq in range(2_400):
        kind = rng.choice(kinds)
        payloads = {
            READING: {
                "timestamp_ms": rng.choice((1, 2**62 + 1)),
                "raw_value": rng.choice((0.0, -0.0, 0.1, 9e9)),
            },
            UPDATE: {
                "enabled": rng.random() < 0.8,
                "unit": rng.choice(("C", "")),
                "sensor_name": f"n{seq}",
            },
            LISTING: {},
        }
        if seq % 4:
            arrived = rng.randint(-5, 30)
            sensor = str(rng.randrange(150))
        else:
            arrived = rng.choice((-5, 0, 1, 5, 10, 20)) + 3 * (kind == UPDATE)
            sensor = rng.choice(("", "a", "a\0"))
        events.append(Event(kind, seq, arrived, sensor, **payloads[kind]))
    return sorted(events, key=lambda event: (event.arrived, event.kind, event.seq))


def join_readings_with_settings(events):
    """Yield each reading with its sensor's current update and the number of listing events for that sensor so far."""
    updates, listing_counts = {}, defaultdict(int)
    for event in events:
        if event.kind == READING:
            yield event, updates.get(event.sensor_id), listing_counts[event.sensor_id]
        else:
            updates[event.sensor_id] = event if event.kind == UPDATE else None
            listing_counts[event.sensor_id] += event.kind == LISTING


def accepted(events):
    return [
        (reading, update, generation)
        for reading, update, generation in join_readings_with_settings(events)
        if update and update.enabled
    ]


def fold(averages, key, value):
    averages[key] = (value + averages[key]) / 2 if key in averages else value
    return averages[key]


def gate(events):
    for reading, update, _ in join_readings_with_settings(events):
        route = (
            "unannounced"
            if update is None
            else "accepted" if update.enabled else "disabled"
        )
        yield reading.seq, reading.sensor_id, reading.timestamp_ms, reading.raw_value, route


def average(events):
    averages = {}
    for reading, update, generation in accepted(events):
        running_avg = fold(averages, (reading.sensor_id, generation), reading.raw_value)
        yield reading.seq, reading.sensor_id, reading.timestamp_ms, running_avg, update.unit, update.sensor_name


def average_per_unit(events):
    averages = {}
    for reading, update, _ in accepted(events):
        key = reading.sensor_id, update.unit
        yield reading.seq, *key, fold(averages, key, reading.raw_value)


def expiring_average(events):
    averages, last_seen = {}, {}
    for reading, _, _ in accepted(events):
        sensor = reading.sensor_id
        should_reset = (
            sensor not in last_seen or reading.arrived > last_seen[sensor] + LIMIT
        )
        if should_reset:
            averages.pop(sensor, None)
        last_seen[sensor] = reading.arrived
        yield reading.seq, sensor, fold(
            averages, sensor, reading.raw_value
        ), should_reset


def holding_average(events):
    averages = {}
    first_updates = {
        event.sensor_id: event for event in reversed(events) if event.kind == UPDATE
    }
    for reading, current_update, _ in join_readings_with_settings(events):
        update = current_update or first_updates.get(reading.sensor_id)
        if update and update.enabled and update.arrived <= reading.arrived + LIMIT:
            running_avg = fold(averages, reading.sensor_id, reading.raw_value)
            settings = update.unit, update.sensor_name
            yield reading.seq, reading.sensor_id, reading.timestamp_ms, running_avg, *settings, current_update is None


def silences(events):
    readings = [reading for reading, _, _ in accepted(events)]
    for index, reading in enumerate(readings):
        deadline = reading.arrived + LIMIT
        history = [
            event
            for event in events
            if event.sensor_id == reading.sensor_id and event.arrived <= deadline
        ]
        is_enabled = [event.enabled for event in history if event.kind == UPDATE][-1]
        if (
            is_enabled
            and deadline < events[-1].arrived
            and not set(history) & set(readings[index + 1 :])
        ):
            yield reading.sensor_id, reading.seq, at(microseconds=deadline)


def spikes(events):
    averages = {}
    mean_deviations = {}
    counts = defaultdict(int)
    for reading, _, _ in accepted(events):
        sensor = reading.sensor_id
        if counts[sensor]:
            deviation = abs(reading.raw_value - averages[sensor])
            if (
                counts[sensor] >= 3
                and deviation > 0.001
                and deviation > 1.5 * mean_deviations[sensor]
            ):
                yield reading.seq, sensor, reading.raw_value, averages[
                    sensor
                ], deviation
            fold(mean_deviations, sensor, deviation)
        fold(averages, sensor, reading.raw_value)
        counts[sensor] += 1


def first_deliveries(events):
    last_seen = {}
    for reading in events:
        key = reading.sensor_id, reading.timestamp_ms, reading.raw_value
        if key not in last_seen or reading.arrived > last_seen[key] + LIMIT:
            yield reading.seq, at(microseconds=reading.arrived), *key
        last_seen[key] = reading.arrived


EVENT_KINDS = (UPDATE, READING, READING, READING)


def run_in_steps(folder, processor, events, segment_rows):
    streams = {}
    for name, kind in EVENT_KIND_BY_FEED.items():
        rows = [
            event._replace(arrived=at(microseconds=event.arrived))
            for event in events
            if event.kind == kind
        ]
        enqueue((folder / "queues" / name).path, rows, EVENT_SCHEMA)
        streams[name] = read_queue(folder / "queues" / name, EVENT_SCHEMA)
    state = JobState.open(processor, folder / "state")
    output = OutputLog(folder / "output", processor.output_schema)
    settings = {
        BATCH_BYTES_SETTING: (folder / "queues").size() // 3,
        SEGMENT_ROWS_SETTING: segment_rows,
    }
    with session_settings(folder.spark, settings):
        jobs.build_typed_job(state, output, **streams).drain()
    assert state.table().last_version() >= 2
    return rows_of(output.read().drop("run_no")), rows_of(state.read())


@pytest.mark.parametrize(
    ("processor", "loop", "kinds"),
    [
        (EnabledSensorFilter(), gate, EVENT_KINDS),
        (Averager(), average, (*EVENT_KINDS, *EVENT_KINDS, LISTING)),
        (PerUnitAverager(), average_per_unit, EVENT_KINDS),
        (ExpiringAverager(SPAN), expiring_average, EVENT_KINDS),
        (BufferingAverager(SPAN), holding_average, EVENT_KINDS),
        (SilenceAlerts(SPAN), silences, EVENT_KINDS),
        (SpikeAlerts(factor=1.5, warm_up=3), spikes, EVENT_KINDS),
        (RedeliveryFilter(SPAN), first_deliveries, (READING,)),
    ],
)
def test_processor_matches_reference_implementation(
    spark, tmp_path, processor, loop, kinds
):
    events = generate_random_events(Random(7), kinds)

    def run(segment_rows):
        return run_in_steps(
            Folder(spark.newSession(), f"{tmp_path}/{segment_rows}"),
            processor,
            events,
            segment_rows,
        )

    with ThreadPoolExecutor() as pool:
        (baseline_output, baseline_state), (segmented_output, segmented_state) = (
            pool.map(run, (10_000, 10))
        )
    assert baseline_output
    assert_same_rows(baseline_output, loop(events))
    assert_same_rows(segmented_output, baseline_output)
    assert_same_rows(segmented_state, baseline_state)


def test_hot_sensor_is_split_across_partitions_and_averaged_exactly_by_default(
    spark, folder
):
    outliers = {
        5: -9999.0,
        123_456: 3.4e38,
        250_001: 65535.0,
        600_000: 1.7e308,
        600_001: 1.7e308,
    }
    value = F.coalesce(
        *(F.when(F.col("id") == seq, outlier) for seq, outlier in outliers.items()),
        F.sin("id"),
    )
    readings_df = spark.range(700_000).select(
        F.col("id").alias("seq"),
        from_epoch_micros(F.lit(0)).alias("arrival"),
        F.lit("hot").alias("sensor_id"),
        F.xxhash64("id").alias("timestamp_ms"),
        value.alias("raw_value"),
    )
    readings_df.write.parquet((folder / "readings").path)
    enqueue(
        (folder / "updates").path,
        [(1, at(days=-30_000), "hot", "Probe", True, "C")],
        schemas.UPDATE_SCHEMA,
    )
    state = JobState.open(Averager(), folder / "state")
    published = []
    state.job(
        lambda step: published.append(
            step.output.select("seq", "average", F.spark_partition_id()).toArrow()
        ),
        readings=read_queue(folder / "readings", schemas.READING_SCHEMA),
        updates=read_queue(folder / "updates", schemas.UPDATE_SCHEMA),
    ).drain()

    (output,), values = (
        published,
        readings_df.toArrow()["raw_value"].to_numpy().tolist(),
    )
    assert output.sort_by("seq")["average"].to_numpy().tolist() == list(
        accumulate(values, lambda a, b: (b + a) / 2)
    )
    assert rows_of(state.entries().where("kind = 'average'"), "average") == [
        (math.inf,)
    ]
    assert max(output[2].value_counts().field("counts").to_pylist()) < 0.4 * len(values)
