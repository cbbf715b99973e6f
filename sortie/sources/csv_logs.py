"""Raw CSV flight logs stored one physical line per row.

Line 1 of each flight is its header. Fields split on commas and bind by
exact header name; extra columns are ignored. A flight whose header lacks a
required column is rejected whole. A data line is valid when its field count
equals the header's and every required field is empty (NULL) or parses:
doubles in decimal or scientific notation, ``NaN`` allowed; labels an
integer, optionally with a zero fraction (``2.0``). One trailing carriage
return per line is dropped.

Parsing is plain column expressions, so it runs in whole-stage code
generation. The only join pairs each line with its flight's header (one row
per flight); adaptive execution broadcasts the headers when they are small
and splits a flight with very many lines when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.schema import LOGGER_COLUMNS

DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^NaN\z"
LABEL_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
REQUIRED = LOGGER_COLUMNS


def _strip_cr(line):
    return F.regexp_replace(line, r"\r\z", "")


def _label_code(text):
    return F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("long")


def headers(log_lines: DataFrame) -> DataFrame:
    """Per flight with a line 1: its header fields and whether it ended in CR."""
    return log_lines.where(F.col("line_no") == F.lit(1)).select(
        "flight_id",
        F.split(_strip_cr(F.col("line")), ",", -1).alias("header"),
        F.col("line").endswith("\r").alias("crlf"),
    )


def header_audit(log_lines: DataFrame) -> DataFrame:
    """Per flight: header field count, missing and extra names (sorted),
    whether the required names present are in canonical order, CRLF, and
    whether the file is accepted."""
    required = F.array(*[F.lit(c) for c in REQUIRED])
    flights = log_lines.select("flight_id").distinct()
    h = flights.join(headers(log_lines), "flight_id", "left").withColumn(
        "header", F.coalesce(F.col("header"), F.array().cast("array<string>"))
    )
    header = F.col("header")
    missing = F.array_sort(F.filter(required, lambda c: ~F.array_contains(header, c)))
    extra = F.array_sort(F.filter(header, lambda c: ~F.array_contains(required, c)))
    present_in_header_order = F.filter(header, lambda c: F.array_contains(required, c))
    present_in_canonical_order = F.filter(required, lambda c: F.array_contains(header, c))
    return h.select(
        "flight_id",
        F.size(header).cast("long").alias("header_columns"),
        missing.alias("missing"),
        extra.alias("extra"),
        (present_in_header_order == present_in_canonical_order).alias("canonical_order"),
        F.coalesce(F.col("crlf"), F.lit(False)).alias("crlf"),
        (F.size(missing) == F.lit(0)).alias("accepted"),
    )


def _header_positions() -> F.Column:
    """Position (1-based) of every required column in the header, in
    canonical order; computed once per flight on the header side."""
    return F.transform(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: F.array_position(F.col("header"), c).cast("int"))


def check_lines(log_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bind each data line to its flight's header and check it. Returns
    ``(checked, rejected)``: checked lines of accepted flights with their
    ``reason`` (NULL when valid) and the 16 typed logger columns (NULL on
    invalid lines), and one row per rejected flight with its reason.

    Each line is split once and the header positions are resolved once per
    flight, so the work per line is one split and 16 array lookups."""
    h = headers(log_lines).select(
        "flight_id",
        F.size("header").alias("_width"),
        _header_positions().alias("_pos"),
        F.array_sort(
            F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(F.col("header"), c))
        ).alias("_missing"),
    )
    rejected = h.where(F.size("_missing") > F.lit(0)).select(
        "flight_id",
        F.lit(None).cast("long").alias("line_no"),
        F.concat(F.lit("missing_columns:"), F.array_join("_missing", ",")).alias("reason"),
    )
    headless = log_lines.select("flight_id").distinct().join(h.select("flight_id"), "flight_id", "left_anti")
    rejected = rejected.unionByName(
        headless.select("flight_id", F.lit(None).cast("long").alias("line_no"), F.lit("missing_header").alias("reason"))
    )
    accepted = h.where(F.size("_missing") == F.lit(0)).select("flight_id", "_width", "_pos")

    text = _strip_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    data = (
        log_lines.where(F.col("line_no") > F.lit(1))
        .select("flight_id", "line_no", text.alias("_text"), fields.alias("_fields"))
        .join(accepted, "flight_id")
        .select(
            "flight_id",
            "line_no",
            F.col("_text").startswith("#").alias("_comment"),
            (F.size("_fields") != F.col("_width")).alias("_bad_width"),
            # The required fields in canonical order; NULL past the line's end.
            F.transform("_pos", lambda p: F.try_element_at(F.col("_fields"), p)).alias("_vals"),
        )
    )
    doubles = F.slice("_vals", 1, len(REQUIRED) - 1)
    label = F.element_at("_vals", len(REQUIRED))
    parses = F.forall(doubles, lambda v: (v == F.lit("")) | v.rlike(DOUBLE_PATTERN)) & (
        # A code too long for a number is no code.
        (label == F.lit("")) | (label.rlike(LABEL_PATTERN) & _label_code(label).isNotNull())
    )
    reason = (
        F.when(F.col("_comment"), F.lit("comment"))
        .when(F.col("_bad_width"), F.lit("field_count"))
        .when(~parses, F.lit("unparsable_field"))
    )

    def typed(i: int, c: str):
        v = F.element_at(F.col("_vals"), i + 1)
        ok = F.col("reason").isNull() & (v != F.lit(""))
        if c == "labels":
            return F.when(ok, _label_code(v)).alias(c)
        return F.when(ok, v.cast("double")).alias(c)

    checked = data.withColumn("reason", reason).select(
        "flight_id", "line_no", "reason", *[typed(i, c) for i, c in enumerate(REQUIRED)]
    )
    return checked, rejected


def split_checked(checked: DataFrame, rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed frames (valid lines) and the quarantine (invalid lines and
    rejected flights, with reasons) from :func:`check_lines`."""
    frames = checked.where(F.col("reason").isNull()).select("flight_id", "line_no", *REQUIRED)
    bad_lines = checked.where(F.col("reason").isNotNull()).select("flight_id", "line_no", "reason")
    return frames, bad_lines.unionByName(rejected)


def parse_log_lines(log_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse logs into typed frames. Returns ``(frames, quarantine)``:
    frames with flight_id, line_no and the 16 logger columns; quarantine
    with flight_id, line_no (NULL for a whole rejected flight) and reason."""
    return split_checked(*check_lines(log_lines))
