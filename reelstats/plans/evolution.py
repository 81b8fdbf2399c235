"""Layer tables whose column set grows from one batch to the next."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.times import strict_date
from reelstats.sources.layers import exists, run_folder, write_layer


def growing_batches(documents: DataFrame) -> list[DataFrame]:
    """JSON documents as one batch for each set of columns that their load dates have.

    The columns and types of a load date are those of its documents; a field
    that is null in all of them is left out. Dates, not documents, are listed
    on the driver.
    """
    dated = documents.withColumn("load_date", strict_date("load_date")).where("load_date is not null")
    found = dated.groupBy("load_date").agg(F.schema_of_variant_agg(F.try_parse_json("body")).alias("fields"))
    dates = defaultdict(list)
    for row in found.orderBy("load_date").collect():
        dates[_columns(row["fields"])].append(row["load_date"])
    return [dated.where(F.col("load_date").isin(days)).withColumn("document", F.from_json("body", columns))
            .select("media_id", "document.*", "load_date") for columns, days in dates.items()]


def _columns(variant_schema: str) -> str:
    """The fields of an object's schema as columns; decimal numbers become doubles."""
    fields = T.DataType.fromDDL(variant_schema.replace("OBJECT<", "STRUCT<")).fields
    kinds = {f.name: "double" if isinstance(f.dataType, T.DecimalType) else f.dataType.simpleString()
             for f in fields if not isinstance(f.dataType, T.NullType)}
    return ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())


def append_evolving(spark: SparkSession, batches: Sequence[DataFrame], path: str,
                    partition_by: str = "load_date") -> DataFrame:
    """Write ``batches`` in turn into one table and read it with merged schema.

    Each batch replaces the load dates it holds. A column first seen in a
    later batch extends the table; partitions written before it read it as
    NULL. A column whose type differs between table and batch takes the type
    that holds both, so 2.5 after whole numbers stays 2.5; the table is then
    rewritten once.
    """
    for batch in batches:
        if exists(spark, path):
            table = spark.read.option("mergeSchema", True).parquet(path)
            common = {f.name: _common_type(spark, f.dataType, batch.schema[f.name].dataType)
                      for f in table.schema if f.name in batch.columns and f.name != partition_by}
            if any(table.schema[name].dataType != kind for name, kind in common.items()):
                copy = run_folder(spark, "wider-types")
                table.withColumns({n: F.col(n).cast(k) for n, k in common.items()}).write.parquet(copy)
                write_layer(spark.read.parquet(copy), path, partition_by=partition_by)
            batch = batch.withColumns({n: F.col(n).cast(k) for n, k in common.items()})
        write_layer(batch, path, partition_by=partition_by)
    return spark.read.option("mergeSchema", True).parquet(path)


def _common_type(spark: SparkSession, a: T.DataType, b: T.DataType) -> T.DataType:
    """The type of a column that holds both: text if either is, else the one Spark gives them."""
    if T.StringType() in (a, b):
        return T.StringType()
    both = F.coalesce(F.lit(None).cast(a), F.lit(None).cast(b)).alias("both")
    return a if a == b else spark.range(0).select(both).schema["both"].dataType
