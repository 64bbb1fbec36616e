"""Reading document tables and keeping intermediate tables of a job."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cograph.session import work_dir

# Documents without an id come after all others wherever order matters.
LAST_ID = 2**63 - 1


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def order_id(column: str = "doc_id") -> Column:
    """The document's place in the corpus order."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: cut from its lineage, so that
    several later steps read it without computing it again and a lost executor
    takes none of it along."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    # Spark deletes the shuffle files of a finished plan once the driver collects
    # its garbage, which a driver with little to do hardly ever does by itself.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` with ``number``, counting its rows from 0 in an order.  Only one row
    for each partition of the sorted table passes through a single task."""
    rows = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)  # Spark puts the partition into the upper bits
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_ahead"))
    return (rows.join(ahead, part == F.col("_part"))
            .withColumn("number", F.col("_ahead") + F.col("_at").bitwiseAND(2**33 - 1)).drop("_at", "_part", "_ahead"))


def carried(keep: Sequence[str]) -> list[Column]:
    """Columns to hand through an operator unchanged, packed into ``kept`` where
    their names can't clash with the operator's own."""
    return [F.struct(*keep).alias("kept")] if keep else []


def sent_text(keep: Sequence[str]) -> list[str]:
    """The text, unless it goes along in ``kept`` anyway."""
    return [] if "text" in keep else ["text"]


def text_column(rows: pa.RecordBatch) -> pa.Array:
    """The texts of a batch, on their own or in ``kept``."""
    return rows.column("text") if "text" in rows.schema.names else pc.struct_field(rows.column("kept"), "text")


def with_carried(schema: str, source: DataFrame) -> StructType:
    """``schema``, and ``kept`` if ``source`` has it."""
    found = StructType.fromDDL(schema)
    return found.add(source.schema["kept"]) if "kept" in source.columns else found
