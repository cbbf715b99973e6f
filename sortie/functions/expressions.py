"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortie.config import TICKS_PER_SECOND
from sortie.schema import (
    NORMAL_LABEL,
    STANDARD_LABELS,
    STANDARD_STATUSES,
    UNKNOWN_LABEL,
    UNKNOWN_STATUS,
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so means and maxima skip it."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero, on its
    scaled binary value. NULL stays NULL and NaN stays NaN."""
    scale = float(10**digits)
    return F.round(col(c) * F.lit(scale)) / F.lit(scale)


def squared_norm(x: str | Column, y: str | Column, z: str | Column) -> Column:
    """x² + y² + z²; NULL when a component is NULL."""
    x, y, z = col(x), col(y), col(z)
    return x * x + y * y + z * z


def shock_magnitude(x="abAccX", y="abAccY", z="abAccZ", digits: int = 4) -> Column:
    """Acceleration norm rounded to ``digits`` decimals. Gravity is neither
    removed nor divided out."""
    return round_half_away(F.sqrt(squared_norm(x, y, z)), digits)


def _decode(code: Column, mapping: Mapping[int, str], default: str) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(code == F.lit(k), F.lit(v)) if out is None else out.when(code == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(default))


def operational_status(labels: str | Column = "labels") -> Column:
    """Fault code to status name; any other code, NULL included, is unknown."""
    return _decode(col(labels), STANDARD_STATUSES, UNKNOWN_STATUS)


def fault_label(labels: str | Column = "labels") -> Column:
    """Fault code to its display label."""
    return _decode(col(labels), STANDARD_LABELS, UNKNOWN_LABEL)


def fault_index(labels: str | Column = "labels") -> Column:
    """Fault code folded onto 0..5, where 5 stands for every unknown code and
    NULL. A number keeps aggregates hash-based where a string label would not."""
    c = col(labels)
    return F.when(c.between(0, 4), c).otherwise(F.lit(5)).cast("long")


def label_of_index(index: str | Column) -> Column:
    """Inverse of :func:`fault_index`, giving the display label."""
    return _decode(col(index), STANDARD_LABELS, UNKNOWN_LABEL)


def is_normal_code(labels: str | Column = "labels") -> Column:
    """True only for code 0; NULL and unknown codes are anomalous."""
    return F.coalesce(col(labels) == F.lit(0), F.lit(False))


def is_normal_label(label: str | Column = "fault_label") -> Column:
    return F.coalesce(col(label) == F.lit(NORMAL_LABEL), F.lit(False))


def second_bucket(ts: str | Column = "timestamp", ticks_per_second: int = TICKS_PER_SECOND) -> Column:
    """Floor of ticks / ticks_per_second; negative ticks floor downwards."""
    return F.floor(col(ts) / F.lit(float(ticks_per_second))).cast("long")


def floor_div(c: str | Column, n: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    c = col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def status_display_label(status: str | Column) -> Column:
    """Display label of any status name: drop a leading run of digits and one
    underscore, turn underscores into spaces, then capitalise each letter that
    starts the text or follows a non-letter and lower-case the rest
    (``5_GPS-DENIED_HOLD`` gives ``Gps-Denied Hold``)."""
    text = F.lower(F.translate(F.regexp_replace(col(status), r"^\d+_", ""), "_", " "))
    # Split after every non-letter, so each piece starts a word.
    pieces = F.split(text, r"(?<=[^\p{L}])")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def firmware_version(firmware: str | Column) -> Column:
    """Firmware as typed, trimmed of surrounding white space, with one
    leading ``v`` or ``V`` dropped."""
    return F.regexp_replace(F.regexp_replace(col(firmware), r"^\s+|\s+$", ""), r"^[vV]", "")


def site_key(site: str | Column) -> Column:
    """Site name trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(col(site), r"^\s+|\s+$", ""))


def uniform_hash(*cols: str | Column, seed: int = 0) -> Column:
    """A deterministic number in [0, 1) per row, fixed by the row's values and
    the seed, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
