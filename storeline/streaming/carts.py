"""Cart and wishlist state kept from the event stream.

The state holds, for each line of a customer, the effect of all its events so far as a function (see ``cart_fold``), and for
each customer the newest event and the newest clear. A batch folds its own events, line by line, and its functions are
applied after the stored ones; only buckets of its customers are rewritten. Events at or below a customer's newest one
are copies and are skipped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.basket import LINE_SCHEMA, cart_event_rows, fold_lines, saved_lines
from storeline.operators.cart_fold import FUNCTION, compose
from storeline.sources.keyed import BUCKETS, KeyedTable
from storeline.sources.versions import replace_part
from storeline.streaming.common import batch_number, feed_stream, run_available

CUSTOMERS = "customer_id bigint, applied_through bigint, last_clear bigint"
FOLDED = f"customer_id bigint, product_id bigint, fn {FUNCTION}"


class CartState:
    """The stored state of one stream under ``folder``; ``lines`` is the table that readers use."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        table = partial(KeyedTable, spark, keys=["customer_id"], buckets=buckets)
        self.customers = table(f"{folder}/customers", CUSTOMERS)
        self.folded = table(f"{folder}/folded", FOLDED)
        self.lines = table(f"{folder}/lines", LINE_SCHEMA)
        self.tables = [self.customers, self.folded, self.lines]

    def apply(self, events: DataFrame, first: int, number: int) -> None:
        """Apply cart ``events`` to the state as it was before change ``first``, as change ``number``."""
        touched = self.customers.touched(events)
        known = self.customers.read(touched, first)
        through = F.coalesce("applied_through", F.lit(-1))
        new = events.join(known, "customer_id", "left").where(F.col("event_id") > through).select(events.columns).distinct()

        seen = new.select("customer_id", F.col("event_id").alias("applied_through"),
                          F.when(F.col("type") == "cart_clear", F.col("event_id")).alias("last_clear"))
        newest = seen.unionByName(known).groupBy("customer_id").agg(
            F.max("applied_through").alias("applied_through"), F.max("last_clear").alias("last_clear"))
        self.customers.replace(newest, touched, number, first)

        clears = known.where("last_clear is not null").select("customer_id", F.col("last_clear").alias("event_id"))
        later = fold_lines(new, clears).withColumnRenamed("fn", "_later")
        both = self.folded.read(touched, first).join(later, ["customer_id", "product_id"], "full")
        fn = F.when(F.col("fn").isNull(), F.col("_later")).when(F.col("_later").isNull(), F.col("fn")).otherwise(
            compose(F.col("fn"), F.col("_later")))
        self.folded.replace(both.select("customer_id", "product_id", fn.alias("fn")), touched, number, first)
        current = saved_lines(self.folded.read(touched), self.customers.read(touched).select("customer_id", "last_clear"))
        self.lines.replace(current, touched, number, first)


def cart_state_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Processes all event files available in ``source_dir``; returns the cart and wishlist state table, of which every
    batch writes a new version."""
    state = CartState(spark, f"{out_dir}/state", buckets)

    def commit(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after a crash starts from the state before it, as a new change.
        first, number = batch_number(spark, batch_id, *[place for table in state.tables for place in table.places()])
        state.apply(replace_part(batch, f"{out_dir}/cart_events", f"batch={batch_id}"), first, number)

    stream = cart_event_rows(feed_stream(spark, "app_events", source_dir, max_files_per_trigger))
    run_available(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(commit))
    return state.lines.read()
