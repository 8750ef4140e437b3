"""Table schemas, topic names, message schemas and shared constants for the parking operator's data."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

# Topic names.
ACTIVITY_TOPIC = "jdbc_activity_logs"
VEHICLE_TOPIC = "jdbc_vehicles"
DEVICE_TOPIC = "devices"
SENSOR_TOPIC = "sensors"
ALERT_TOPIC = "tracked_vehicles"
HOURLY_COUNT_TOPIC = "parking_lot_vehicle"
VISIT_COUNT_TOPIC = "parking_lot_agg"
RAW_SPACE_TOPIC = "parking_space_state_raw"
SPACE_TOPIC = "parking_space_state"

# Known values of activity_type, state and vehicle_type. The data may contain others.
ENTRY = "in"
EXITS = ("out", "exit")
OCCUPIED = "in"
FREE = "out"
MOTOR_TYPES = ("car", "motorbike", "truck")
VEHICLE_TYPES = (*MOTOR_TYPES, "bicycle")

# Sentinel vehicle id that a gate logs when it cannot read the license plate.
UNREAD_VEHICLE_ID = 1

# Common schema for reading all topics. A higher seq means a later arrival.
MESSAGE_SCHEMA = "seq long, arrived_at timestamp, msg_key string, msg_value string"

TABLE_SCHEMAS = {
    "activity_logs": (
        "id long, activity_type string, vehicle_id long, logged_at timestamp, parking_lot_id long"
    ),
    "vehicles": (
        "id long, license_plate string, vehicle_type string, created_at timestamp,"
        " updated_at timestamp, is_tracked boolean, owner_id long"
    ),
    "sensors": "id string, parking_space_id long, is_active boolean, updated_at timestamp",
    "parking_spaces": (
        "id long, parking_lot_id long, state string, vehicle_id long, updated_at timestamp"
    ),
    "capture_cursors": "source_table string, last_id long, last_time timestamp",
}


def _build_struct(fields: dict, optional: tuple[str, ...] = ()) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in fields.items()
        ]
    )


INTEGER = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()

# JSON schema of each message type. Fields are required unless listed as optional.
ACTIVITY_MESSAGE = _build_struct(
    {
        "id": INTEGER,
        "activity_type": TEXT,
        "vehicle_id": INTEGER,
        "timestamp": INTEGER,
        "parking_lot_id": INTEGER,
    }
)
VEHICLE_MESSAGE = _build_struct(
    {
        "id": INTEGER,
        "license_plate": TEXT,
        "vehicle_type": TEXT,
        "created_at": INTEGER,
        "updated_at": INTEGER,
        "is_tracked": BOOLEAN,
        "owner_id": INTEGER,
    },
    optional=("updated_at",),
)
SENSOR_MESSAGE = _build_struct(
    {"id": TEXT, "vehicle_id": INTEGER, "state": TEXT, "created_at": TEXT},
    optional=("vehicle_id",),
)
ALERT_MESSAGE = _build_struct(
    {
        "vehicle_id": INTEGER,
        "license_plate": TEXT,
        "parking_lot_id": INTEGER,
        "timestamp": TEXT,
        "activity_type": TEXT,
        "owner_id": INTEGER,
    },
    optional=("license_plate", "parking_lot_id", "activity_type", "owner_id"),
)
HOURLY_COUNT_MESSAGE = _build_struct(dict.fromkeys(MOTOR_TYPES, INTEGER))

# Key and value payload schemas of a parking space update, and the schema names used in their envelopes.
SPACE_KEY = _build_struct({"id": INTEGER})
SPACE_KEY_NAME = "parking_space_id_schema"
SPACE_VALUE = _build_struct(
    {"state": TEXT, "vehicle_id": INTEGER, "updated_at": TEXT}, optional=("vehicle_id",)
)
SPACE_VALUE_NAME = "parking_state_schema"
