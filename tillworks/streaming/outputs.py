"""Output sinks and checkpointing for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.session import create_local_dataframe
from tillworks.sources.filesystem import FileSystem
from tillworks.sources.releases import ROUTED_TABLES_DIR
from tillworks.streaming.arrivals import watch_parquet
from tillworks.streaming.keyed import TOMBSTONE_COLUMN, KeyedTable


@dataclass
class StreamOutput:
    """A job's directory of tables and checkpoints, and the streaming queries that write to it.

    Restarting a job on the same directory resumes from its checkpoints. With a trigger ``interval`` such as
    ``"1 minute"``, the job runs until stopped; otherwise it processes all available data and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream to a table with exactly-once semantics, using Spark's file sink."""
        self._declare(name, df.schema.jsonValue())
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        self._start(name, writer.option("path", f"{self.folder}/{name}"))

    def route(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append each row to the table named by ``destination`` using a single query. Call at most once per output."""
        for name, columns in table_columns.items():
            self._declare(
                name, {**df.select(*columns).schema.jsonValue(), "routed": True}
            )
        self.append(
            ROUTED_TABLES_DIR,
            df.withColumn("table", destination),
            ["table", *partition_by],
        )

    def relay(self, name: str, df: DataFrame) -> DataFrame:
        """Append a stream to an intermediate table and return a new stream that reads from it.

        Only stateless queries use adaptive query execution, so this separates a join from later stateful operators.
        """
        self.append(name, df)
        if not self.interval:
            self.wait()
        return watch_parquet(self.spark, f"{self.folder}/{name}", df.schema)

    def upsert(self, name: str, agg_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert the groups updated by each micro-batch into a keyed table."""
        table = self._keyed_table(name, keys, agg_df.drop(TOMBSTONE_COLUMN).schema)
        self._for_each_batch(name, agg_df, "update", table.upsert)

    def update(
        self, name: str, agg_df: DataFrame, key: str, initial_df: DataFrame
    ) -> None:
        """Like ``upsert``, but seed the table from ``initial_df`` and never insert new keys."""
        self._for_each_batch(
            name,
            agg_df,
            "update",
            self._keyed_table(name, [key], initial_df, closed=True).upsert,
        )

    def replace(
        self, name: str, agg_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """After each micro-batch, overwrite a table with ``transform`` applied to the complete aggregation result."""
        table = self._keyed_table(
            name,
            [],
            transform(create_local_dataframe(self.spark, [], agg_df.schema)).schema,
        )
        self._for_each_batch(
            name,
            agg_df,
            "complete",
            lambda batch_df: table.replace(transform(batch_df)),
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while self.queries:
                self.queries = [
                    query for query in self.queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is reprocessed when the job resumes."""
        while self.queries:
            self.queries.pop().stop()

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an output table, whether or not the job is running."""
        fs = FileSystem(self.spark, self.folder)
        if not fs.exists(self._schema_path(name)):
            return KeyedTable(self.spark, f"{self.folder}/{name}").read()
        schema_json = fs.read_json(self._schema_path(name))
        schema = StructType.fromJson(schema_json)
        if schema_json.get("routed"):
            return (
                self.read(ROUTED_TABLES_DIR)
                .filter(col("table") == name)
                .select(*schema.names)
            )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .select(*schema.names)
        )

    def _declare(self, name: str, schema_json: dict) -> None:
        fs = FileSystem(self.spark, self.folder)
        if not fs.exists(self._schema_path(name)):
            fs.write_json(self._schema_path(name), schema_json)

    def _keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        df_or_schema: DataFrame | StructType,
        closed: bool = False,
    ) -> KeyedTable:
        table = KeyedTable(self.spark, f"{self.folder}/{name}")
        table.create(keys, df_or_schema, closed)
        return table

    def _for_each_batch(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame], None],
    ) -> None:
        self._start(
            name,
            df.writeStream.outputMode(mode).foreachBatch(
                lambda batch_df, _: write_batch(batch_df)
            ),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{name}"
        )
        self.queries.append(writer.start())

    def _schema_path(self, name: str) -> str:
        return f"{self.folder}/_schemas/{name}.json"
