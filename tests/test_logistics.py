import pytest


def test_deep_chain_and_cycle(spark):
    from storeline.operators.hierarchy import resolve_tree

    depth = 40
    rows = [("n0", "N0", None)] + [(f"n{i}", f"N{i}", f"n{i-1}") for i in range(1, depth)]
    rows += [("c1", "C1", "c2"), ("c2", "C2", "c1"), ("o1", "O1", "missing")]
    nodes = spark.createDataFrame(rows, "distributor_id string, distributor_name string, parent_distributor_id string")
    got = {r.distributor_id: r for r in resolve_tree(nodes).collect()}
    assert got["n39"].hierarchy_depth == 39 and got["n39"].root_distributor_id == "n0"
    assert got["n39"].hierarchy_path == " > ".join(f"N{i}" for i in range(depth))
    for bad in ("c1", "c2", "o1"):
        assert got[bad].root_distributor_id is None and got[bad].hierarchy_depth is None
