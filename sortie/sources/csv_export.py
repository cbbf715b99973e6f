"""CSV export of result tables and reading them back by header name.

Spark writes doubles in their shortest round-trip form (``1.0E8`` style),
NaN as ``NaN`` and NULL as an empty field, so reading the text back and
casting restores every value exactly. Reading binds columns by header name,
never by position: the files are read as text columns named by the header,
then cast to the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortie.sources.tables import write_table


def export_csv(df: DataFrame, table_dir: str) -> tuple[str, int]:
    """Write ``df`` as a CSV snapshot with a header row. Returns the snapshot
    path and the exported row count, observed during the write."""
    obs = Observation("exported")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    path = write_table(observed, table_dir, fmt="csv", header="true", nullValue="", emptyValue='""')
    return path, int(obs.get["rows"])


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header, binding each declared column by name and
    casting it. A missing column is an error naming it."""
    text = spark.read.option("header", "true").option("inferSchema", "false").option("nullValue", "").csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
