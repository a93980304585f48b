"""Chunked replay of one cart line's events.

The effect of a run of events on a (customer, product) line is a function of the line's state before the
run. For each of the four ways the line can start (cart line present or not, wishlist line present or
not) the outcome is fixed in shape: each list is present or absent, its quantity is
min(a * cart0 + b * wish0 + k, 999) for small whole numbers a, b, k, and its time stamp is either set by
an event of the run or inherited from the start. Such functions compose associatively, so a line's events
are folded in event-id chunks of bounded size, in parallel, and the chunk results are combined in a
bounded-fan-in tree. No line's events are ever gathered in one place, however many there are.

A cart_clear between two events of a line is carried on the later event as ``last_clear`` (the
customer's latest clear before it); a clear between two chunks is applied when they are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_QUANTITY = 999

_CASE_FIELDS = [
    ("cp", "boolean"), ("ca", "int"), ("cb", "int"), ("ck", "int"), ("cts", "timestamp_ntz"), ("cinh", "boolean"),
    ("wp", "boolean"), ("wa", "int"), ("wb", "int"), ("wk", "int"), ("wts", "timestamp_ntz"), ("winh", "boolean"),
]
FUNCTION = (f"struct<cases: array<struct<{', '.join(f'{n}: {t}' for n, t in _CASE_FIELDS)}>>, first_clear: bigint, "
            "first_id: bigint, last_id: bigint>")


def _cap(c: Column) -> Column:
    return F.least(c, F.lit(MAX_QUANTITY))


def _case(cp, ca, cb, ck, cts, cinh, wp, wa, wb, wk, wts, winh) -> Column:
    values = [cp, ca, cb, ck, cts, cinh, wp, wa, wb, wk, wts, winh]
    return F.struct(*[F.lit(v).cast(t).alias(n) if not isinstance(v, Column) else v.cast(t).alias(n)
                      for (n, t), v in zip(_CASE_FIELDS, values)])


def identity() -> Column:
    """The function of an empty run: every case keeps its start state."""
    cases = []
    for c0 in (False, True):
        for w0 in (False, True):
            cases.append(_case(c0, 1 if c0 else 0, 0, 0, None, True, w0, 0, 1 if w0 else 0, 0, None, True))
    return F.struct(F.array(*cases).alias("cases"), F.lit(None).cast("bigint").alias("first_clear"),
                    F.lit(None).cast("bigint").alias("first_id"), F.lit(None).cast("bigint").alias("last_id"))


def _apply(s: Column, x: Column, cleared: Column) -> Column:
    """One event applied to one case."""
    cp1 = s["cp"] & ~cleared
    t, ts = x["type"], x["created_at"]
    q = F.coalesce(x["quantity"], F.lit(1))
    add = (t == "cart_add") & q.between(1, MAX_QUANTITY)
    set_ = (t == "cart_set") & q.between(0, MAX_QUANTITY) & cp1
    drop_cart = (t == "cart_remove") | ((t == "wishlist_move") & cp1)
    to_wish = (t == "wishlist_move") & cp1
    to_cart = (t == "cart_move") & s["wp"]
    drop_wish = (t == "wishlist_remove") | add | to_cart
    zero = F.lit(0)

    cp = (F.when(add | to_cart, F.lit(True)).when(set_, q != 0).when(drop_cart, F.lit(False)).otherwise(cp1))
    ca = F.when(add, F.when(cp1, s["ca"]).otherwise(zero)).when(set_, zero) \
        .when(to_cart, _cap(F.when(cp1, s["ca"]).otherwise(zero) + s["wa"])).otherwise(s["ca"])
    cb = F.when(add, F.when(cp1, s["cb"]).otherwise(zero)).when(set_, zero) \
        .when(to_cart, _cap(F.when(cp1, s["cb"]).otherwise(zero) + s["wb"])).otherwise(s["cb"])
    ck = F.when(add, _cap(F.when(cp1, s["ck"]).otherwise(zero) + q)).when(set_, q) \
        .when(to_cart, _cap(F.when(cp1, s["ck"]).otherwise(zero) + s["wk"])).otherwise(s["ck"])
    changed_cart = add | set_ | to_cart
    cts = F.when(changed_cart, ts).otherwise(s["cts"])
    cinh = F.when(changed_cart, F.lit(False)).otherwise(s["cinh"])

    wp = F.when(to_wish, F.lit(True)).when(drop_wish, F.lit(False)).otherwise(s["wp"])
    wa = F.when(to_wish, s["ca"]).otherwise(s["wa"])
    wb = F.when(to_wish, s["cb"]).otherwise(s["wb"])
    wk = F.when(to_wish, s["ck"]).otherwise(s["wk"])
    wts = F.when(to_wish, ts).otherwise(s["wts"])
    winh = F.when(to_wish, F.lit(False)).otherwise(s["winh"])
    # Forms of absent lists are reset so they never leak into later sums.
    ca, cb, ck = (F.when(cp, v).otherwise(zero) for v in (ca, cb, ck))
    wa, wb, wk = (F.when(wp, v).otherwise(zero) for v in (wa, wb, wk))
    return _case(cp, ca, cb, ck, cts, cinh, wp, wa, wb, wk, wts, winh)


def fold_events(events_sorted: Column) -> Column:
    """The function of one chunk's events (sorted by event_id). A clear before the chunk's first event is
    left to the combination with the previous chunk."""
    def step(acc: Column, x: Column) -> Column:
        cleared = x["last_clear"].isNotNull() & acc["last_id"].isNotNull() & (x["last_clear"] > acc["last_id"])
        return F.struct(
            F.transform(acc["cases"], lambda c: _apply(c, x, cleared)).alias("cases"),
            F.when(acc["first_id"].isNull(), x["last_clear"]).otherwise(acc["first_clear"]).alias("first_clear"),
            F.coalesce(acc["first_id"], x["event_id"]).alias("first_id"),
            x["event_id"].alias("last_id"),
        )

    return F.aggregate(events_sorted, identity(), step)


def compose(f: Column, g: Column) -> Column:
    """The function of running ``f``'s events and then ``g``'s."""
    gap = g["first_clear"].isNotNull() & f["last_id"].isNotNull() & (g["first_clear"] > f["last_id"])

    def combine(fc: Column) -> Column:
        fcp = fc["cp"] & ~gap
        idx = F.when(fcp, 2).otherwise(0) + F.when(fc["wp"], 1).otherwise(0) + 1
        gc = F.element_at(g["cases"], idx)
        fca, fcb, fck = (F.when(fcp, fc[n]).otherwise(F.lit(0)) for n in ("ca", "cb", "ck"))

        def form(ga: Column, gb: Column, gk: Column) -> tuple[Column, Column, Column]:
            return (_cap(ga * fca + gb * fc["wa"]), _cap(ga * fcb + gb * fc["wb"]),
                    _cap(ga * fck + gb * fc["wk"] + gk))

        ca, cb, ck = form(gc["ca"], gc["cb"], gc["ck"])
        wa, wb, wk = form(gc["wa"], gc["wb"], gc["wk"])
        cts = F.when(gc["cinh"], fc["cts"]).otherwise(gc["cts"])
        cinh = gc["cinh"] & fc["cinh"]
        wts = F.when(gc["winh"], fc["wts"]).otherwise(gc["wts"])
        winh = gc["winh"] & fc["winh"]
        return _case(gc["cp"], ca, cb, ck, cts, cinh, gc["wp"], wa, wb, wk, wts, winh)

    return F.struct(
        F.transform(f["cases"], combine).alias("cases"),
        F.when(f["first_id"].isNull(), g["first_clear"]).otherwise(f["first_clear"]).alias("first_clear"),
        F.coalesce(f["first_id"], g["first_id"]).alias("first_id"),
        F.coalesce(g["last_id"], f["last_id"]).alias("last_id"),
    )


def replay_lines(looked_up: DataFrame, chunk_ids: int, fan_in: int, min_event_id: int,
                 max_event_id: int) -> DataFrame:
    """Per (customer_id, product_id): the line's function from an empty start. ``looked_up`` holds line
    events with ``last_clear``. Events are folded per ``chunk_ids``-wide event-id chunk, then chunk
    functions are combined ``fan_in`` at a time until one per line remains."""
    keys = ["customer_id", "product_id"]
    level = looked_up.groupBy(*keys, F.floor(F.col("event_id") / F.lit(chunk_ids)).alias("_chunk")).agg(
        fold_events(F.array_sort(F.collect_list(F.struct(
            "event_id", "type", "quantity", "created_at", "last_clear")))).alias("fn"))
    low, high = min_event_id // chunk_ids, max_event_id // chunk_ids
    while low != high:
        level = level.groupBy(*keys, F.floor(F.col("_chunk") / F.lit(fan_in)).alias("_up")).agg(
            F.aggregate(F.array_sort(F.collect_list(F.struct("_chunk", "fn"))), identity(),
                        lambda acc, x: compose(acc, x["fn"])).alias("fn")
        ).withColumnRenamed("_up", "_chunk")
        low, high = low // fan_in, high // fan_in
    return level.drop("_chunk")
