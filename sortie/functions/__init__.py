"""Column expressions for telemetry: decoding, shock, rounding, buckets."""

from sortie.functions.expressions import (
    fault_index,
    fault_label,
    firmware_version,
    floor_div,
    is_normal_code,
    is_normal_label,
    label_of_index,
    nan_to_null,
    operational_status,
    round_half_away,
    second_bucket,
    shock_magnitude,
    site_key,
    squared_norm,
    status_display_label,
    uniform_hash,
)

__all__ = [
    "fault_index",
    "fault_label",
    "firmware_version",
    "floor_div",
    "is_normal_code",
    "is_normal_label",
    "label_of_index",
    "nan_to_null",
    "operational_status",
    "round_half_away",
    "second_bucket",
    "shock_magnitude",
    "site_key",
    "squared_norm",
    "status_display_label",
    "uniform_hash",
]
