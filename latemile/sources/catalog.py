"""Table storage in the Spark catalog, for accessing data by table name rather than by path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod


@dataclass(frozen=True)
class Catalog:
    """A table store backed by one catalog namespace. Whether overwrites are atomic depends on the table format.

    If `order_buckets` is set, tables with an `order_id` column are bucketed by it, so joins on it avoid a shuffle.
    """

    spark: SparkSession
    namespace: str = "default"
    order_buckets: int | None = None

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def replace(self, name: str, df: DataFrame) -> int:
        writer = df.write
        if self.order_buckets and "order_id" in df.columns:
            # Rebalance by bucket so that each task does not write a file per bucket. Skewed buckets are still split.
            with_bucket = df.withColumn(
                "_bucket", pmod(F.hash("order_id"), lit(self.order_buckets))
            )
            writer = (
                with_bucket.hint("rebalance", "_bucket")
                .drop("_bucket")
                .write.bucketBy(self.order_buckets, "order_id")
            )
        writer.saveAsTable(f"{self.namespace}.{name}", mode="overwrite")
        return self.read(name).count()
