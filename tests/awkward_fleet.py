"""Generate rows of the nine input tables for a small synthetic sensor fleet covering edge cases.

The data is skewed: one sensor sends a third of all rows. Arrival times cluster on and around hour boundaries,
producing many ties and exact hits on time limits. The payloads are deliberately corrupted for the tests.
"""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import pairwise, product

from tests.support import epoch_ms

FIRST_HOUR = datetime(2025, 3, 4)
HOURS = 96
ARRIVAL_OFFSETS_US = (
    0,
    0,
    0,
    0,
    1,
    -1,
    999,
    5_000_000,
    -5_000_000,
    5_000_001,
    1_800_000_000,
)
HOT_SENSOR_ID = "hot"
EDGE_CASE_IDS = (
    "",
    "7",
    "a",
    "A",
    " a",
    "a\x00",
    "a\x00b",
    "café",
    "cafe\u0301",
    'q"\\',
    "\U0001f321",
    "x" * 300,
)
ANNOUNCED_IDS = (*EDGE_CASE_IDS, *(f"s{i}" for i in range(18)))
SENDER_IDS = (*ANNOUNCED_IDS[:-2], "S3 ", "stranger", None)
NAMES = ("Probe", "", 'say "hi"\n\t\\', "µ \U0001f321")
UNITS = ("C", "C", "F", "K", "", "c")
EDGE_CASE_VALUES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -9999.0,
    65535.0,
    5e-324,
)
CLOCK_ERRORS_MS = (0, 0, 0, -700, -600_000, -600_001, 600_000, 600_001, -86_400_000)
EDGE_CASE_TIMESTAMPS = (None, 0, -1, 2**62 + 1, -(2**62) - 1)
OPERATORS = ("reading-filter", "reading-averager", "another-operator")


def generate_edge_case_fleet(seed=1):
    chance = random.Random(seed)
    return {
        "reading_log": _generate_log_rows(chance, 900, SENDER_IDS, _generate_reading),
        "sensor_log": _generate_log_rows(chance, 240, (*ANNOUNCED_IDS, None), _update),
        "reading_messages": _generate_messages(
            chance,
            _generate_log_rows(chance, 700, SENDER_IDS, _generate_reading),
            "timestamp",
            "value",
        ),
        "sensor_messages": _generate_messages(
            chance,
            _generate_log_rows(chance, 240, ANNOUNCED_IDS, _update),
            "name",
            "enabled",
            "unit",
        ),
        "retired_sensors": _generate_deny_list(chance),
        "sensor_renames": _generate_renames(chance),
        **_generate_savepoints(chance),
    }


def _random_timestamp(chance):
    return FIRST_HOUR + timedelta(
        hours=chance.randrange(1, HOURS), microseconds=chance.choice(ARRIVAL_OFFSETS_US)
    )


def _generate_log_rows(chance, count, sensor_ids, generate_fields):
    rows = []
    for _ in range(count):
        arrival = _random_timestamp(chance)
        sensor = HOT_SENSOR_ID if chance.random() < 1 / 3 else chance.choice(sensor_ids)
        rows.append((arrival, sensor, *generate_fields(chance, sensor, arrival)))
        while chance.random() < 0.1:
            redelivery_delay = timedelta(
                hours=chance.randrange(2), microseconds=chance.randrange(2)
            )
            rows.append((rows[-1][0] + redelivery_delay, *rows[-1][1:]))
    return [
        (seq, *row)
        for seq, row in zip(chance.sample(range(-10, 3 * len(rows)), len(rows)), rows)
    ]


def _generate_reading(chance, sensor, arrival):
    timestamp = epoch_ms(arrival) + chance.choice(CLOCK_ERRORS_MS)
    is_stuck = sensor == "s1" or (sensor == HOT_SENSOR_ID and arrival.day == 5)
    value = 21.5 if is_stuck else round(chance.gauss(20, 2), 2)
    return _maybe_edge_case(chance, EDGE_CASE_TIMESTAMPS, timestamp), _maybe_edge_case(
        chance, EDGE_CASE_VALUES, value
    )


def _update(chance, _sensor, _arrival):
    settings = chance.choice(NAMES), chance.random() < 0.8, chance.choice(UNITS)
    return tuple(None if chance.random() < 0.02 else setting for setting in settings)


def _maybe_edge_case(chance, edge_cases, default):
    return chance.choice(edge_cases) if chance.random() < 0.06 else default


def _generate_messages(chance, log_rows, *keys):
    return [
        (seq, arrival, _generate_payload(chance, dict(zip(("id", *keys), values))))
        for seq, arrival, *values in log_rows
    ]


def _generate_payload(chance, fields):
    payload = json.dumps(fields, ensure_ascii=chance.random() < 0.5)
    variants = [
        None,
        "",
        payload[:-1],
        payload + "}",
        f"[{payload}]",
        json.dumps(dict(reversed(fields.items())), indent=1),
        json.dumps(fields | {"meta": {"id": None}, "tags": [1]}),
        json.dumps(fields | {"id": 7}),
        json.dumps(fields | {"timestamp": "2025-03-04T08:15:00.250Z"}),
        json.dumps(fields | {"value": "1.5e1"}),
        '{"id": "overridden", ' + payload[1:],
    ]
    return chance.choice(variants) if chance.random() < 0.25 else payload


def _generate_deny_list(chance):
    rows = [
        (sensor, _random_timestamp(chance))
        for sensor in (
            HOT_SENSOR_ID,
            HOT_SENSOR_ID,
            "",
            "a",
            "s2",
            "s2",
            "s4",
            "unknown",
            None,
        )
    ]
    return [*rows, rows[2], ("s5", None), ("s4", None), (None, None)]


def _generate_renames(chance):
    chain = ["s6", *(f"step{i}" for i in range(9)), "s7"]
    cycle = ["s8", "s9", "s10", "s11", "s9"]
    extra_edges = [
        ("s12", "step4"),
        ("s13", "s7"),
        ("", "A"),
        ("s14", "s14"),
        ("s15", None),
        (None, "s15"),
    ]
    renames = [
        (*edge, _random_timestamp(chance))
        for edge in (*pairwise(chain), *pairwise(cycle), *extra_edges)
    ]
    conflicting_renames = [
        ("a", new_id, FIRST_HOUR) for new_id in ("z", "\uffff", "\U0001f321")
    ]
    return [*renames, renames[0], *conflicting_renames, ("s0", "s1", None)]


def _generate_savepoints(chance):
    catalog = [
        ("b/2", datetime(2025, 2, 2)),
        ("c", datetime(2025, 2, 1)),
        ("a", datetime(2025, 2, 2)),
    ]
    averages, sensors = [], []
    for savepoint, sensor in product(
        ("a", "b/2", "c", "uncatalogued"),
        (HOT_SENSOR_ID, "stranger", "gone", *ANNOUNCED_IDS),
    ):
        if chance.random() < 0.7:
            averages.append(
                (
                    savepoint,
                    sensor,
                    chance.choice((math.nan, math.inf, 0.0, 19.0, 20.5, 20.5)),
                )
            )
        settings = _update(chance, sensor, None)
        for operator in OPERATORS:
            settings = (
                _update(chance, sensor, None) if chance.random() < 0.2 else settings
            )
            sensor_state = dict(
                zip(("id", "name", "enabled", "unit"), (sensor, *settings))
            )
            sensor_state = _maybe_edge_case(
                chance, [sensor_state | {"name": None, "unit": None}], sensor_state
            )
            sensors += [(savepoint, operator, sensor, sensor_state)] * chance.choice(
                (0, 1, 1, 2, 3)
            )
    return {"savepoints": catalog, "saved_averages": averages, "saved_sensors": sensors}
