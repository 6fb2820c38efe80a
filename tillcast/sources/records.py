"""JSON record files for the serving layer: one object per row, nulls kept as
JSON null, timestamps as ISO text; written in parallel, read back with a
declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_records(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("dateFormat", "yyyy-MM-dd")
     .json(path))


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("dateFormat", "yyyy-MM-dd").json(path))
