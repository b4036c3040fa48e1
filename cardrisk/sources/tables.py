"""Reading the stored tables.

Parquet timestamps written without a zone come back as ``TIMESTAMP_NTZ``;
they are UTC instants, so they are cast to ``TIMESTAMP`` in the UTC session
(watermarks and epoch arithmetic need the zoned type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from cardrisk.session import use_utc


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``TIMESTAMP_NTZ`` column to ``TIMESTAMP`` (the session is UTC)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select([F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` (a file or a folder of parts)."""
    use_utc(spark)
    return as_utc_timestamps(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path`` to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return done.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(done)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that jobs add to, also before its first row was written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)
    return spark.read.schema(schema).parquet(path) if there else spark.createDataFrame([], schema)
