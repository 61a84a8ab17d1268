"""Stream stages that carry their state from one micro-batch to the next in tables.

Spark's own stateful operators judge late rows, expire state and emit rows by one fixed rule. A stage here sets its own
rules as plain DataFrame steps: every micro-batch takes the tables that the one before it left, and leaves new ones. Steps are
numbered and computed once. One that was interrupted is computed again from the same state and replaces what it had written, so that a restart
neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.streaming.runner import read_rows, run_stage

Tables = dict[str, DataFrame]
Keep = Callable[[DataFrame], DataFrame]
_LEDGER = T.StructType([T.StructField("step", T.LongType())])


@dataclass
class CarriedStage:
    """A stage with its tables under ``root``.

    ``step`` turns a micro-batch and the state into the new state and the output tables. Its last argument keeps a table that it uses more than once, for
    as long as the step lasts. With ``closes`` it is also called without a micro-batch when the input has ended for now, to emit what is
    complete by then. ``state`` and ``outputs`` give the tables' schemas. ``publish`` hands a step's outputs on under the step's number and may be
    called again for the last step, which must change nothing.

    State of earlier steps stays where it is; steps before the newest may be deleted at any time.
    """

    root: str
    step: Callable[[DataFrame | None, Tables, Keep], Tables]
    state: Mapping[str, str]
    outputs: Mapping[str, str]
    publish: Callable[[Tables, int], None] | None = None
    closes: bool = False

    def run(self, source: DataFrame, name: str) -> None:
        """Take all input that is there, and emit what is complete by then."""
        spark = source.sparkSession
        last = self._last_step(spark)
        if last is not None:
            self._publish(spark, last)
        run_stage(source, self._take, f"{self.root}/checkpoints/{name}", name)
        last = self._last_step(spark)
        # A micro-batch's step has an even number, the step at its end the odd one after it.
        if self.closes and last is not None and last % 2 == 0:
            self._compute(spark, None, last + 1)

    def rows(self, spark: SparkSession, output: str) -> DataFrame:
        """All rows of an output table so far."""
        return read_rows(spark, f"{self.root}/tables/{output}", _schema(self.outputs[output]))

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self._compute(batch.sparkSession, batch, 2 * batch_id)

    def _compute(self, spark: SparkSession, batch: DataFrame | None, step: int) -> None:
        last = self._last_step(spark)
        if last is None or last < step:
            kept: list[DataFrame] = []

            def keep(table: DataFrame) -> DataFrame:
                kept.append(table.persist())
                return table

            state = {
                name: spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(self._path("state", name, last))
                for name, schema in self.state.items()
            }
            try:
                self._write(self.step(batch if batch is None else keep(batch), state, keep), step)
            finally:
                for table in kept:
                    table.unpersist()
            spark.createDataFrame([(step,)], _LEDGER).coalesce(1).write.mode("overwrite").parquet(self._path("state", "ledger", step))
        self._publish(spark, step)

    def _write(self, tables: Tables, step: int) -> None:
        """Write all tables of a step at the same time."""
        paths = {name: self._path("state" if name in self.state else "tables", name, step) for name in tables}
        with ThreadPoolExecutor(len(tables)) as pool:
            writes = [pool.submit(inheritable_thread_target(table.write.mode("overwrite").parquet), paths[name]) for name, table in tables.items()]
        for write in writes:
            write.result()

    def _publish(self, spark: SparkSession, step: int) -> None:
        if self.publish:
            self.publish({name: spark.read.schema(schema).parquet(self._path("tables", name, step)) for name, schema in self.outputs.items()}, step)

    def _last_step(self, spark: SparkSession) -> int | None:
        return read_rows(spark, f"{self.root}/state/ledger", _LEDGER).agg(F.max("step")).first()[0]

    def _path(self, kind: str, name: str, step: int) -> str:
        return f"{self.root}/{kind}/{name}/step-{step:012d}"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
