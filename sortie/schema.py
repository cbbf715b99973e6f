"""Column names, schemas and the fault dictionary of flight telemetry.

Logger columns keep the raw logger's names. Time is a logger tick: 1,000,000
ticks per second, counted from the vehicle's power-on.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Sensor columns of one logged frame, in the logger's canonical order.
SENSOR_COLUMNS = [
    "DesRoll", "Roll", "DesPitch", "Pitch", "DesYaw", "Yaw",
    "ErrRP", "ErrYaw",
    "abAccX", "abAccY", "abAccZ",
    "abGyrX", "abGyrY", "abGyrZ",
]

# The 16 columns every raw log must hold, in canonical order.
LOGGER_COLUMNS = ["timestamp", *SENSOR_COLUMNS, "labels"]

# Columns of a raw frame once it is bound to its flight.
FRAME_COLUMNS = ["flight_id", "vehicle_id", "frame_seq", *LOGGER_COLUMNS]

# Columns of a sanitized frame.
SANITIZED_COLUMNS = [*FRAME_COLUMNS, "operational_status", "total_kinetic_shock_g"]

# Columns of an enriched frame.
ENRICHED_COLUMNS = [*SANITIZED_COLUMNS, "second_bucket", "fault_label"]

MANIFEST_COLUMNS = [
    "flight_id", "vehicle_id", "log_name", "format", "started_at",
    "duration_s", "firmware", "site", "remarks", "uploaded_at",
]

# Standard fault codes and the operational status each decodes to.
STANDARD_STATUSES = {
    0: "0_NORMAL_FLIGHT",
    1: "1_ATTITUDE_DRIFT",
    2: "2_CRITICAL_OSCILLATION",
    3: "3_ACTUATOR_SATURATION",
    4: "4_AVIONICS_FREEZE",
}
# Status of any other code, NULL included.
UNKNOWN_STATUS = "UNKNOWN_ANOMALY"


def display_label(status: str) -> str:
    """Display form of a status: strip the leading code and underscore, turn
    underscores into spaces, then upper-case every letter that starts the text
    or follows a non-letter and lower-case the others."""
    text = re.sub(r"^\d+_", "", status).replace("_", " ")
    out = []
    previous_is_letter = False
    for ch in text:
        out.append(ch.lower() if previous_is_letter else ch.upper())
        previous_is_letter = ch.isalpha()
    return "".join(out)


# Display labels of the standard codes, and of every other code.
STANDARD_LABELS = {code: display_label(status) for code, status in STANDARD_STATUSES.items()}
UNKNOWN_LABEL = display_label(UNKNOWN_STATUS)
NORMAL_LABEL = STANDARD_LABELS[0]
ALL_LABELS = [*STANDARD_LABELS.values(), UNKNOWN_LABEL]

_D = T.DoubleType()
_L = T.LongType()

FRAMES_SCHEMA = T.StructType(
    [T.StructField("flight_id", _L), T.StructField("vehicle_id", _L), T.StructField("frame_seq", _L)]
    + [T.StructField(c, _D) for c in ["timestamp", *SENSOR_COLUMNS]]
    + [T.StructField("labels", _L), T.StructField("received_at", T.TimestampNTZType())]
)

SANITIZED_SCHEMA = T.StructType(
    [T.StructField("flight_id", _L), T.StructField("vehicle_id", _L), T.StructField("frame_seq", _L)]
    + [T.StructField(c, _D) for c in ["timestamp", *SENSOR_COLUMNS]]
    + [
        T.StructField("labels", _L),
        T.StructField("operational_status", T.StringType()),
        T.StructField("total_kinetic_shock_g", _D),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", _L),
        T.StructField("vehicle_id", _L),
        T.StructField("log_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("duration_s", _L),
        T.StructField("firmware", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [T.StructField("flight_id", _L), T.StructField("line_no", _L), T.StructField("line", T.StringType())]
)
