"""A small synthetic dataset of edge cases: ties, boundary values, nulls and malformed messages.

Timestamps lie on a coarse grid with small offsets, so many rows fall on or near the thresholds
that the jobs check. Keys are skewed: a third of the rows belong to one vehicle, lot, sensor or space.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.helpers import EPOCH, T0, ms, format_timestamp

MALFORMED_PAYLOADS = (
    None,
    "",
    "ping",
    "[]",
    "{}",
    "7",
    "null",
    '[{"id":1}]',
    '{"id":1,"state":"i',
    '{"id":1} x',
    '{"id":1}{}',
)
PLATES = (
    *(
        "AB-1",
        "ab 1",
        "AB1",
        "AB2",
        "AB",
        "BA1",
        "AAB1",
        "AAAB1",
        "A",
        "B",
        "",
        " - ",
        None,
    ),
    *("é1", "É1", "车-1", "😀1", 'Q"\\1', "X" * 300, "X" * 299 + "Y"),
)
TYPES = ("car", "car", "motorbike", "truck", "bicycle", "Car", None)
DIRECTIONS = ("in",) * 9 + ("out",) * 6 + ("exit",) * 2 + ("IN", "")
STATES = ("in",) * 6 + ("out",) * 6 + ("IN", "belegt·ü", 1)
OFFSETS = (
    0,
    0,
    0,
    0.0004,
    0.9,
    1,
    29,
    30,
    31,
    60,
    60.000001,
    61,
    900,
    900.5,
    3599.999,
    3600,
    -1,
    -30,
)
SENSORS = [f"s{number}" for number in range(1, 13)]


class FuzzRandom(Random):
    def maybe(self, value, null_probability: float = 0.05):
        return None if self.random() < null_probability else value

    def skewed(self, num_keys: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(1, num_keys)

    def time(self) -> datetime:
        day = self.choice((0, 0, 1, 1, 2, 3, 7, 14, 21, 30, 31))
        return T0 + timedelta(
            days=day, hours=self.choice((0, 0, 6, 12)), seconds=self.choice(OFFSETS)
        )

    def value(self, fields: dict) -> str | None:
        """Serialize the fields as JSON, occasionally returning a malformed payload or a missing or mistyped field."""
        if self.random() < 0.04:
            return self.choice(MALFORMED_PAYLOADS)
        fields, name = dict(fields), self.choice(list(fields))
        if self.random() < 0.05:
            del fields[name]
        elif self.random() < 0.08:
            fields[name] = self.choice((None, "7", 1.5, True, 2**63, -5, [1], {"a": 1}))
        return json.dumps(
            fields,
            ensure_ascii=False,
            separators=self.choice(((",", ":"), (", ", ": "))),
        )

    def log(self, messages: list[tuple]) -> list[tuple]:
        """Build a message log from ``(key, value)`` pairs: add duplicates, assign sequence numbers and shuffle."""
        for duplicate in self.sample(messages, len(messages) // 10):
            messages.insert(self.randrange(len(messages)), duplicate)
        step = timedelta(days=32) / len(messages)
        records = [
            (7 * index - 20, T0 + index * step, *message)
            for index, message in enumerate(messages)
        ]
        return self.sample(records, len(records))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = FuzzRandom(seed)
    activity_logs = [_random_activity_row(rng, 3 * index) for index in range(700)]
    activity_logs.sort(
        key=lambda row: (row[3] or T0) + timedelta(days=rng.choice((0, 0, 0, 0, 3)))
    )
    vehicles = [_random_vehicle_row(rng, vehicle_id) for vehicle_id in range(1, 31)]
    vehicles[0] = (1, "AB-1", "car", T0 - timedelta(days=9), T0, True, 1)
    vehicle_versions = [
        *vehicles[3:],
        *[_random_vehicle_row(rng, rng.skewed(34)) for _ in range(120)],
    ]
    readings = [_random_reading(rng, activity_logs) for _ in range(900)]
    device_topics = ("sensors", "sensor", "sensorss", "Sensors", "sensors/1", None)
    device_messages = [(rng.choice(device_topics), value) for value in readings[:200]]
    device_log = rng.log(device_messages)
    return {
        "activity_logs": activity_logs,
        "vehicles": vehicles,
        "sensors": [
            (
                sensor_id,
                rng.maybe(1 + index // 2, 0.1) if index else 1,
                index < 3 or rng.maybe(index != 7, 0.1),
                T0,
            )
            for index, sensor_id in enumerate(SENSORS)
        ],
        "parking_spaces": [
            (
                space_id,
                1 + space_id % 2 if space_id != 4 else None,
                rng.maybe("out", 0.3),
                9,
                rng.maybe(rng.time(), 0.3),
            )
            for space_id in (1, 2, 3, 4, 5, 8, 9)
        ],
        "capture_cursors": [
            ("activity_logs", 2070, None),
            ("vehicles", 12, T0 + timedelta(days=1)),
        ],
        "activity_messages": rng.log(
            [(None, _random_activity_message(rng, row)) for row in activity_logs[20:]]
        ),
        "vehicle_messages": rng.log(
            [(None, _random_vehicle_message(rng, row)) for row in vehicle_versions]
        ),
        "sensor_messages": rng.log([(None, value) for value in readings]),
        "device_messages": device_log + device_log[:10],
        "space_state_messages": rng.log(
            [
                (_random_space_key(rng), rng.value(_random_space_state(rng)))
                for _ in range(150)
            ]
        ),
        "space_envelopes": rng.log([_random_envelopes(rng) for _ in range(250)]),
        "hourly_count_messages": rng.log(
            [_random_hourly_counts(rng) for _ in range(120)]
        ),
    }


def _random_activity_row(rng: FuzzRandom, id: int) -> tuple:
    fields = (rng.choice(DIRECTIONS), rng.skewed(33), rng.time(), rng.skewed(3))
    return id, *[rng.maybe(field, 0.02) for field in fields]


def _random_activity_message(rng: FuzzRandom, row: tuple) -> str | None:
    id, activity_type, vehicle_id, event_time, lot_id = row
    reported_time = (
        rng.choice((EPOCH, T0 + timedelta(days=120)))
        if rng.random() < 0.02
        else event_time
    )
    fields = {
        "id": id,
        "activity_type": activity_type,
        "vehicle_id": vehicle_id,
        "timestamp": ms(reported_time),
    }
    return rng.value({**fields, "parking_lot_id": lot_id})


def _random_vehicle_row(rng: FuzzRandom, id: int) -> tuple:
    timestamps = rng.maybe(rng.time() - timedelta(days=40), 0.1), rng.maybe(
        rng.time(), 0.2
    )
    return (
        id,
        rng.choice(PLATES),
        rng.choice(TYPES),
        *timestamps,
        rng.maybe(rng.random() < 0.6),
        rng.maybe(id % 3),
    )


def _random_vehicle_message(rng: FuzzRandom, row: tuple) -> str | None:
    id, plate, vehicle_type, created_at, updated_at, is_tracked, owner_id = row
    timestamps = {
        "created_at": ms(created_at),
        "updated_at": 0 if rng.random() < 0.05 else ms(updated_at),
    }
    fields = {
        "id": id,
        "license_plate": plate,
        "vehicle_type": vehicle_type,
        **timestamps,
    }
    return rng.value({**fields, "is_tracked": is_tracked, "owner_id": owner_id})


def _random_reading(rng: FuzzRandom, activity_logs: list[tuple]) -> str | None:
    _, _, vehicle_id, event_time, _ = rng.choice(activity_logs)
    created_at = _random_time_text(
        rng, (event_time or T0) + timedelta(seconds=rng.choice(OFFSETS))
    )
    sensor_id = (
        rng.choice(("S1", "ghost", ""))
        if rng.random() < 0.05
        else SENSORS[rng.skewed(11) - 1]
    )
    fields = {
        "id": sensor_id,
        "vehicle_id": rng.maybe(vehicle_id, 0.3),
        "state": rng.choice(STATES),
    }
    return rng.value({**fields, "created_at": created_at})


def _random_time_text(rng: FuzzRandom, time: datetime) -> str:
    invalid_timestamps = (
        time.isoformat(),
        str(time)[:19],
        "2025-02-30 00:00:00.000000",
        "2025-03-03 24:00:00.000000",
    )
    return (
        rng.choice(invalid_timestamps)
        if rng.random() < 0.05
        else format_timestamp(time)
    )


def _random_space_key(rng: FuzzRandom) -> str | None:
    edge_case_keys = (
        None,
        "",
        "007",
        "-3",
        "+3",
        " 3",
        "3\n",
        "3.0",
        "B-3",
        "٣",
        str(2**63),
        str(-(2**63)),
    )
    return rng.choice(edge_case_keys) if rng.random() < 0.3 else str(rng.skewed(9))


def _random_space_state(rng: FuzzRandom) -> dict:
    vehicle_id = rng.maybe(rng.randint(1, 5), 0.4)
    return {
        "state": rng.choice(STATES),
        "vehicle_id": vehicle_id,
        "updated_at": _random_time_text(rng, rng.time()),
    }


def _random_envelopes(rng: FuzzRandom) -> tuple[str | None, str | None]:
    def build_envelope(payload: dict, field_specs: list[tuple]) -> str | None:
        if rng.random() < 0.05:
            return rng.value(payload)
        fields = [
            {"type": field_type, "optional": optional, "field": name}
            for name, field_type, optional in field_specs
        ]
        schema = json.dumps(
            {"type": "struct", "fields": fields if rng.random() > 0.03 else []}
        )
        return f'{{"schema": {schema}, "payload": {rng.value(payload) or "null"}}}'

    value_fields = [
        ("state", "string", False),
        ("vehicle_id", "int64", True),
        ("updated_at", "string", False),
    ]
    value = _random_space_state(rng)
    if rng.random() < 0.2:
        value_fields.append(
            (
                "reserved",
                rng.choice(("boolean", "float")),
                rng.choice((True, False, None, "true")),
            )
        )
        value["reserved"] = rng.choice((True, None, "yes"))
    return build_envelope(
        {"id": rng.skewed(9)}, [("id", "int64", False)]
    ), build_envelope(value, value_fields)


def _random_hourly_counts(rng: FuzzRandom) -> tuple[str | None, str | None]:
    key = rng.choice(
        ("2025-03-03 00:00:00", "2025-03-03 01:00:00", "2025-03-03T01", "", None)
    )
    vehicle_types = rng.sample(("car", "motorbike", "truck", "Car", "a b"), 3)
    return key, rng.value(
        {vehicle_type: rng.randint(0, 9) for vehicle_type in vehicle_types}
    )
