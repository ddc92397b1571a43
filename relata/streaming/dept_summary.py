"""The department summary of a change stream, from state that Spark keeps for blocks of employees.

Spark's state store remembers the current department, pay and status of every
employee. They are kept in a fixed number of blocks, because each key of the store
costs a task several calls, however little it holds. A micro-batch only touches the
blocks of the employees it changes, however long the feed has been running.
What comes out are removed and added images; their sums correct the stored summary,
which has one row per department.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from relata.functions import is_active
from relata.operators.changes import DELETE, INSERT, UPDATE
from relata.plans.common import staff
from relata.plans.staff_feed import ARRIVAL_ORDER, merge_summary, summary_of, summary_view
from relata.sources.table_set import TableSet
from relata.sources.tables import table_path
from relata.sources.workdir import new_work_path
from relata.streaming.change_stream import feed_stream

IMAGE = "dept_id int, salary decimal(10,2), status string"
#: What the state store keeps for a block.
BLOCK_IMAGES = "images array<struct<emp_id bigint, dept_id int, salary decimal(10,2), status string>>"
#: Blocks that all employees are spread over. A stream that has started needs the same number from then on.
BLOCKS = 16_384
SUMMARY = "dept_id int, headcount bigint, _sal_sum decimal(20,2), _sal_n bigint, active_cnt bigint"
#: State of this kind needs the store that keeps each key on its own.
PROVIDER = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _image_keeper() -> StatefulProcessor:
    """A processor that applies the changes of a block's employees and gives the images they had and those they have now.

    It is built in a function, so that it travels to the tasks with the job.
    """

    class ImageKeeper(StatefulProcessor):
        def init(self, handle) -> None:
            self.block = handle.getValueState("block", BLOCK_IMAGES)

        def handleInitialState(self, key, initialState, timerValues) -> None:
            self.block.update(([tuple(image.values()) for image in initialState.images],))

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            changes = defaultdict(list)
            for _, emp_id, op, *position, dept_id, salary, status in rows:
                changes[emp_id].append((position, op, (dept_id, salary, status)))
            stored = self.block.get()
            images = {emp_id: tuple(image) for emp_id, *image in stored[0]} if stored else {}
            replaced = []
            for emp_id, own in changes.items():
                before = after = images.get(emp_id)
                # One employee's rows of one micro-batch.
                for _, op, image in sorted(own, key=itemgetter(0)):
                    if op == DELETE:
                        after = None
                    elif (op == INSERT) == (after is None):
                        after = image
                if after == before:
                    continue
                if after is None:
                    del images[emp_id]
                else:
                    images[emp_id] = after
                replaced += [(-1, before), (1, after)]
            if replaced:
                self.block.update(([(emp_id, *image) for emp_id, image in images.items()],))
            for sign, image in replaced:
                if image is not None:
                    yield Row(sign=sign, dept_id=image[0], salary=image[1], status=image[2])

        def close(self) -> None:
            pass

    return ImageKeeper()


def _block() -> Column:
    return F.pmod(F.hash("emp_id"), F.lit(BLOCKS)).alias("block")


def image_changes(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """A stream of images (sign, dept_id, salary, status) that the feed removes, -1, and adds, 1.

    Employees start from ``snapshot``. Changes apply in arrival order, and a change_id
    that is delivered again is dropped.
    """
    blocks = snapshot.groupBy(_block()).agg(F.collect_list(F.struct("emp_id", "dept_id", "salary", "status")).alias("images"))
    changes = feed.where(F.col("op").isin(INSERT, UPDATE, DELETE)).dropDuplicates(["change_id"])
    return (
        changes.select(_block(), "emp_id", "op", *ARRIVAL_ORDER, "dept_id", "salary", "status")
        .groupBy("block")
        .transformWithState(
            statefulProcessor=_image_keeper(),
            outputStructType=f"sign int, {IMAGE}",
            outputMode="Append",
            timeMode="None",
            initialState=blocks.groupBy("block"),
        )
    )


def add_to_summary(tables: TableSet, images: DataFrame, epoch: int) -> None:
    """Correct the stored summary by a micro-batch's images; a batch that comes again changes nothing."""
    if epoch < tables.counter("batches"):
        return
    sign = F.col("sign").cast("bigint")
    differences = images.select(
        "dept_id",
        sign.alias("headcount"),
        (sign * F.coalesce("salary", F.lit(0))).cast("decimal(20,2)").alias("_sal_sum"),
        F.when(F.col("salary").isNotNull(), sign).otherwise(0).alias("_sal_n"),
        F.when(is_active("status"), sign).otherwise(0).alias("active_cnt"),
    )
    summary = merge_summary(tables.read("summary", SUMMARY), differences)
    tables.commit({"summary": summary}, counters={"batches": epoch + 1})


def stored_summary(tables: TableSet) -> DataFrame:
    return summary_view(tables.read("summary", SUMMARY))


def run_summary_stream(spark: SparkSession, snapshot: DataFrame, feed: DataFrame, root: str) -> TableSet:
    """Add every feed file that has arrived to the summary at ``root``, then stop.

    Calling it again with the same ``root`` goes on after the last batch.
    """
    tables = TableSet(spark, f"{root}/tables")
    if not tables.counter("started"):
        tables.commit({"summary": summary_of(snapshot)}, counters={"started": 1})
    with _setting(spark, *PROVIDER):
        query = (
            image_changes(feed, snapshot)
            .writeStream.foreachBatch(lambda images, epoch: add_to_summary(tables, images, epoch))
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return tables


def stream_dept_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-department summary kept current as change batches arrive."""
    feed = feed_stream(spark, table_path(sf_dir, "employee_changes"))
    return stored_summary(run_summary_stream(spark, staff(spark, sf_dir), feed, new_work_path(spark, "summary_stream")))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
