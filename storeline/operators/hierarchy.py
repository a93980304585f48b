"""Versioned distributor dimension and the distributor tree.

The tree walk uses pointer jumping: every unresolved node repeatedly replaces its pointer by its
ancestor's pointer, so a chain of depth D resolves in about log2(D) rounds of one self-join each, with no
fixed depth limit. A node whose pointer leads to an unknown id, or whose jumped distance exceeds the
number of nodes (only possible around a cycle), is settled as unreachable and gets NULLs; the walk ends
when no node is left unsettled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeline.functions import latest_row
from storeline.session import ensure_checkpoint_dir

PATH_SEPARATOR = " > "
OPEN_END = "9999-12-31 23:59:59"


def latest_versions(master: DataFrame) -> DataFrame:
    """Each distributor's row with the greatest effective_from (ties by effective_to, NULL greatest)."""
    key = [F.col("effective_from"), F.col("effective_to").isNull(), F.col("effective_to")]
    r = master.groupBy("distributor_id").agg(
        latest_row(key, ["distributor_name", "parent_distributor_id"]).alias("_r")
    )
    return r.select("distributor_id", "_r.distributor_name", "_r.parent_distributor_id")


def resolve_tree(nodes: DataFrame) -> DataFrame:
    """Root, name path and depth for nodes ``(distributor_id, distributor_name, parent_distributor_id)``
    with unique ids. Returns the three tree columns per id, NULL where no root is reachable.

    Nodes with a root are found by ids alone; only theirs get a path, since the names along a cycle never end."""
    rooted = _walk_up(nodes, named=False).where(F.col("root_distributor_id").isNotNull()).select("distributor_id")
    tree = _walk_up(nodes.join(rooted, "distributor_id", "left_semi"), named=True)
    return nodes.select("distributor_id").join(tree, "distributor_id", "left")


def _walk_up(nodes: DataFrame, named: bool) -> DataFrame:
    """The tree columns by doubling steps towards the root; without names the path is NULL."""
    joined = (lambda *names: F.concat_ws(PATH_SEPARATOR, *names)) if named else lambda *_: F.lit(None).cast("string")
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    is_root = F.col("parent_distributor_id").isNull()
    state = nodes.select(
        F.col("distributor_id").alias("id"),
        F.col("parent_distributor_id").alias("anc"),
        F.col("distributor_name").alias("seg"),
        F.lit(1).alias("d"),
        F.when(is_root, F.col("distributor_id")).alias("root"),
        F.when(is_root, F.col("distributor_name")).alias("path"),
        F.when(is_root, F.lit(0)).alias("depth"),
        F.lit(False).alias("dead"),
    ).checkpoint()
    n = state.count()
    rounds = math.ceil(math.log2(max(n, 2))) + 2
    for _ in range(rounds):
        if state.where(F.col("root").isNull() & ~F.col("dead")).isEmpty():
            break
        a = state.select(
            F.col("id").alias("a_id"), F.col("anc").alias("a_anc"), F.col("seg").alias("a_seg"),
            F.col("d").alias("a_d"), F.col("root").alias("a_root"), F.col("path").alias("a_path"),
            F.col("depth").alias("a_depth"),
        )
        j = state.join(a, state.anc == a.a_id, "left")
        pending = F.col("root").isNull() & ~F.col("dead")
        missing = pending & (F.col("a_id").isNull() | (F.col("d") > F.lit(n)))
        resolves = pending & F.col("a_id").isNotNull() & F.col("a_root").isNotNull()
        jumps = pending & F.col("a_id").isNotNull() & F.col("a_root").isNull()
        state = j.select(
            "id",
            F.when(jumps, F.col("a_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(jumps, joined("a_seg", "seg")).otherwise(F.col("seg")).alias("seg"),
            F.when(jumps, F.col("a_d") + F.col("d")).otherwise(F.col("d")).alias("d"),
            F.when(resolves, F.col("a_root")).otherwise(F.col("root")).alias("root"),
            F.when(resolves, joined("a_path", "seg")).otherwise(F.col("path")).alias("path"),
            F.when(resolves, F.col("a_depth") + F.col("d")).otherwise(F.col("depth")).alias("depth"),
            (F.col("dead") | missing).alias("dead"),
        ).checkpoint()
    return state.select(
        F.col("id").alias("distributor_id"),
        F.col("root").alias("root_distributor_id"),
        F.col("path").alias("hierarchy_path"),
        F.col("depth").cast("int").alias("hierarchy_depth"),
    )


def distributor_hierarchy(master: DataFrame) -> DataFrame:
    """Per distributor (its latest version): root, name path from the root and depth."""
    nodes = latest_versions(master)
    tree = resolve_tree(nodes)
    return nodes.join(tree, "distributor_id").select(
        "distributor_id", "distributor_name", "parent_distributor_id", "root_distributor_id", "hierarchy_path",
        "hierarchy_depth",
    )


def distributor_history(master: DataFrame) -> DataFrame:
    """Type-2 history: numbered versions with validity ranges and current flag, each carrying its
    distributor's tree values."""
    w = Window.partitionBy("distributor_id").orderBy(
        F.col("effective_from"), F.col("effective_to").asc_nulls_last()
    )
    versions = master.select(
        "*",
        F.row_number().over(w).cast("int").alias("version_number"),
        F.lead("effective_from").over(w).alias("_next_from"),
        F.count(F.lit(1)).over(Window.partitionBy("distributor_id")).alias("_versions"),
    )
    start = F.to_timestamp_ntz(F.col("effective_from").cast("string"))
    next_start = F.to_timestamp_ntz(F.col("_next_from").cast("string"))
    valid_to = (
        F.when(F.col("effective_to").isNotNull(), F.to_timestamp_ntz(F.col("effective_to").cast("string")))
        .when(F.col("_next_from").isNotNull(), next_start - F.expr("INTERVAL 1 SECOND"))
        .otherwise(F.to_timestamp_ntz(F.lit(OPEN_END)))
    )
    current = F.coalesce(
        F.col("is_current"),
        (F.col("version_number") == F.col("_versions")) & F.col("effective_to").isNull(),
    )
    tree = distributor_hierarchy(master).select(
        "distributor_id", "root_distributor_id", "hierarchy_path", "hierarchy_depth"
    )
    return versions.join(tree, "distributor_id", "left").select(
        "distributor_id", "distributor_name", "parent_distributor_id", "zone", "address_line1", "address_line2",
        "city", "state", "postal_code", "country", start.alias("valid_from"), valid_to.alias("valid_to"),
        "version_number", current.alias("current_flag"), "root_distributor_id", "hierarchy_path",
        "hierarchy_depth",
    )
