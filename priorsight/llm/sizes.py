"""Keeping data small: broadcasts by measured size, compressed intermediate tables and small Arrow batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.session import shared_dir

#: Largest table, in bytes of its columns, that is copied to every executor.
BROADCAST_BYTES = 48 << 20


def small_enough(table: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a materialized ``table`` for broadcast if all its values fit in ``most`` bytes.

    A larger one is returned as it is, for a shuffle join with the same rows.
    """
    widths = []
    for field in table.schema:
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            widths.append(F.coalesce(F.octet_length(field.name), F.lit(0)) + 16)
        elif kind == "array":
            widths.append(F.greatest(F.size(field.name), F.lit(0)) * 32 + 16)
        else:
            widths.append(F.lit(64 if kind == "struct" else 8))
    total = table.agg(F.sum(sum(widths, F.lit(16)).cast("long"))).first()[0] or 0
    return F.broadcast(table) if total <= most else table


def stored(table: DataFrame) -> DataFrame:
    """Compute ``table`` once into a compressed table in the session's shared folder.

    For text this takes a fraction of a checkpoint's space.
    """
    path = f"{shared_dir(table.sparkSession)}/stored-{uuid.uuid4().hex}"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def limit_arrow_batches(table: DataFrame, rows: int = 1_000, most: int = 4 << 20) -> None:
    """Have the session of ``table`` hand rows to Python in batches of at most ``rows`` and about ``most`` bytes.

    Spark's defaults suit short rows; with whole texts a batch takes tens of
    megabytes, several times over, in the executor and in its Python workers.
    """
    conf = table.sparkSession.conf
    for key, value in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", most)):
        conf.set(f"spark.sql.execution.arrow.{key}", value)
