"""Tests for message decoding and encoding. All payloads are synthetic, and many are deliberately corrupted."""

import json
import math
import random

import pytest

from gaugeline import schemas
from gaugeline.operators.codec import (
    READING_FORMAT,
    SENSOR_FORMAT,
    profile_fields,
    repair_readings,
)
from gaugeline.plans import messages, readings, savepoints
from gaugeline.sources.inputs import InputTables
from tests.support import (
    START,
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    rows_of,
)


def reading(sensor='"s"', timestamp="1", value="2.5", more=""):
    return f'{{"id":{sensor},"timestamp":{timestamp},"value":{value}{more}}}'


READING_CASES = {
    reading(): ("s", 1, 2.5),
    ' {\r\n\t"value" : 25E-1 , "timestamp":1,"id":"s"}\n': ("s", 1, 2.5),
    reading(sensor='""'): ("", 1, 2.5),
    reading(sensor='" $1 S\\u00e9\\n\\"\\\\"'): (' $1 Sé\n"\\', 1, 2.5),
    reading(sensor="123456789012345678901234567890"): (
        "123456789012345678901234567890",
        1,
        2.5,
    ),
    reading(timestamp=str(2**63 - 1), value="7"): ("s", 2**63 - 1, 7.0),
    reading(timestamp=str(-(2**63)), value="1e-999"): ("s", -(2**63), 0.0),
    reading(more=',"meta":{"id":"other","value":null},"end":true,"corrupt":"x"'): (
        "s",
        1,
        2.5,
    ),
    reading(value='"wrong"', more=',"value":3'): ("s", 1, 3.0),
    reading(more=',"\\u0069d":"escaped key"'): ("escaped key", 1, 2.5),
    reading(more=',"deep":' + "[" * 1500 + "]" * 1500): ("s", 1, 2.5),
    reading(more=',"long":"' + "\\n" * 100_000 + '"'): ("s", 1, 2.5),
    None: "empty",
    "": "empty",
    " ": "malformed",
    "null": "malformed",
    '"text"': "malformed",
    reading()[:-1]: "malformed",
    reading() + "x": "malformed",
    reading() + reading(): "malformed",
    reading() + ',{"end":true}]}': "malformed",
    f"[{reading()}]": "malformed",
    reading().replace('"', "'"): "malformed",
    reading(more=","): "malformed",
    reading(value="NaN"): "malformed",
    reading(value="01"): "malformed",
    reading(sensor='"line\nbreak"'): "malformed",
    "{}": "missing_field",
    reading(value="null"): "missing_field",
    reading(more=',"id":null'): "missing_field",
    reading().replace("id", "ID"): "missing_field",
    reading(sensor="1.0"): "bad_value",
    reading(sensor="1e2"): "bad_value",
    reading(sensor="true"): "bad_value",
    reading(sensor='{"a":1}'): "bad_value",
    reading(timestamp="1.0"): "bad_value",
    reading(timestamp="1e3"): "bad_value",
    reading(timestamp='"1"'): "bad_value",
    reading(timestamp=str(2**63)): "bad_value",
    reading(value='"2.5"'): "bad_value",
    reading(value="1e999"): "bad_value",
    reading(value="9" * 400): "bad_value",
}


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        [(seq, START, payload) for seq, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


def get_decode_results(spark, message_format, payloads):
    columns = [field.column for field in message_format.fields]
    inspected = message_format.inspect(make_messages_df(spark, payloads)).collect()
    return {
        row.payload: row.reason or tuple(row[name] for name in columns)
        for row in inspected
    }


def decode_with_stdlib(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        message = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "malformed" if payload else "empty"
    if not isinstance(message, dict):
        return "malformed"
    fields = sensor, timestamp, value = [
        message.get(key) for key in READING_FORMAT.keys
    ]
    if any(field is None for field in fields):
        return "missing_field"
    has_valid_types = (
        type(sensor) in (str, int)
        and type(timestamp) is int
        and type(value) in (int, float)
    )
    if (
        not has_valid_types
        or not -(2**63) <= timestamp < 2**63
        or not math.isfinite(value)
    ):
        return "bad_value"
    return str(sensor), timestamp, float(value)


def test_readings_are_decoded_or_rejected_with_reason(spark):
    assert get_decode_results(spark, READING_FORMAT, READING_CASES) == READING_CASES


def test_sensor_messages_require_boolean_enabled_field(spark):
    cases = {
        '{"id":"s","name":"","enabled":false,"unit":"µg/m³"}': (
            "s",
            "",
            False,
            "µg/m³",
        ),
        '{"unit":1,"enabled":true,"name":-2,"id":3}': ("3", "-2", True, "1"),
        '{"id":"s","name":"n","enabled":"true","unit":"C"}': "bad_value",
        '{"id":"s","name":"n","enabled":1,"unit":"C"}': "bad_value",
        reading(): "missing_field",
    }
    assert get_decode_results(spark, SENSOR_FORMAT, cases) == cases


def test_decoding_fuzzed_readings_matches_stdlib(spark):
    rng, payloads = random.Random(5), set()
    fragments = [
        *'{}[]",:\\ \n-+.eE019',
        "null",
        "true",
        '"id":',
        '"value":1,',
        "\\u0041",
        "",
    ]
    while len(payloads) < 20_000:
        text = rng.choice(
            [
                reading(),
                reading(sensor="70", value="-0.5e1", more=',"x":{"id":[1,"]"]}'),
            ]
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randint(0, 2) :]
            )
        payloads.add(text)
    decoded = get_decode_results(spark, READING_FORMAT, payloads)
    assert {
        text: actual
        for text, actual in decoded.items()
        if actual != decode_with_stdlib(text)
    } == {}


def test_repairs_only_valid_timestamp_and_numeric_strings(spark):
    repairable = {
        reading(timestamp='"1970-01-01T00:00:02Z"'): (2000, 2.5, "timestamp"),
        reading(value='"-1e2"'): (1, -100.0, "value"),
        reading(timestamp='"1969-12-31T23:59:59.250Z"', value='"3"'): (
            -750,
            3.0,
            "both",
        ),
    }
    bad_times = (
        "2025-02-29T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T00:00:00",
        "2025-03-01T00:00:00.5Z",
        "1",
    )
    unrepairable = [reading(timestamp=f'"{time}"') for time in bad_times]
    unrepairable += [
        reading(value=f'"{value}"')
        for value in (" 1", "1\\n", "NaN", "1e999", "+1", "1d", "")
    ]
    repaired_df = repair_readings(
        make_messages_df(
            spark, [*repairable, *unrepairable, reading(), reading("null", value='"1"')]
        )
    )
    assert_same_rows(
        rows_of(repaired_df, "timestamp_ms", "raw_value", "repaired"),
        repairable.values(),
    )


def test_profile_fields_counts_last_occurrence_of_each_top_level_key(spark):
    payloads = [
        reading(),
        reading(more=',"value":null,"":[],"end":{"a":1},"big":1e999'),
        "[1]",
        "{}",
    ]
    profile_df = profile_fields(make_messages_df(spark, payloads), READING_FORMAT)
    assert set(rows_of(profile_df, "field", "json_type", "messages", "expected")) == {
        ("id", "string", 2, True),
        ("timestamp", "number", 2, True),
        ("value", "number", 1, True),
        ("value", "null", 1, True),
        ("", "array", 1, False),
        ("end", "object", 1, False),
        ("big", "number", 1, False),
    }


def test_output_messages_round_trip(spark, awkward_dir):
    parsed = {
        row.seq: json.loads(row.payload)
        for row in messages.encode_output(spark, awkward_dir).collect()
    }
    assert {tuple(message) for message in parsed.values()} == {
        ("id", "timestamp", "value", "unit", "name")
    }
    expected = rows_of(readings.averaged_readings(spark, awkward_dir))
    assert_same_rows(
        [(seq, *message.values()) for seq, message in parsed.items()], expected
    )


@pytest.mark.parametrize(
    "job", [messages.encode_sensors, savepoints.reannounce_sensors]
)
def test_sensor_messages_round_trip_as_single_line_json(spark, awkward_dir, job):
    for row in job(spark, awkward_dir).collect():
        fields = {
            "id": row.sensor_id,
            "name": row.sensor_name,
            "enabled": row.enabled,
            "unit": row.unit,
        }
        assert "\n" not in row.payload
        assert list(json.loads(row.payload).items()) == list(fields.items())


def test_encoding_preserves_all_valid_updates(spark, awkward_dir):
    encoded_df = messages.encode_sensors(spark, awkward_dir)
    updates_df = InputTables(spark, awkward_dir).updates()
    assert_same_rows(
        rows_of(encoded_df.drop("payload")), rows_of(updates_df.drop("arrival"))
    )


def test_reannounces_all_non_retired_sensors_with_complete_config(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).execute("""
        SELECT DISTINCT sensor_id, sensor.name, sensor.enabled, sensor.unit
        FROM saved_sensors ANTI JOIN retired_sensors USING (sensor_id)
        WHERE savepoint_id = 'b/2' AND operator_uid = 'reading-filter'""")
    announced_df = savepoints.reannounce_sensors(spark, awkward_dir).drop("payload")
    assert_same_rows(
        rows_of(announced_df), [row for row in expected.fetchall() if None not in row]
    )
