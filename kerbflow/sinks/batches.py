"""An append-only Parquet table with exactly-once batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.storage import StoragePath


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def consume(df: DataFrame) -> None:
    """Evaluate an already committed batch with a no-op write, so a stateful stream still updates its state."""
    df.write.format("noop").mode("append").save()


class BatchFolder:
    """Stores one subfolder per batch, written to a staging path and then renamed to the batch token.

    Suitable for tables that receive few batches. Use ``CommitLogFolder`` for streaming output.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, token: str) -> None:
        """Append a batch idempotently. Retries are still evaluated, as stateful streams must consume every batch."""
        staging_dir = self.folder.draft()
        conform_to_schema(df, self.schema).write.parquet(staging_dir.path)
        self.folder.commit(staging_dir, token)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(recursiveFileLookup="true")
        return reader.parquet(self.folder.path)

    def stream(self, **options: str) -> DataFrame:
        self.folder.make_folder()
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup="true", **options
        )
        return reader.parquet(self.folder.path)
