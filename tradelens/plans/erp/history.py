"""Audit trail of sales orders: every state an order has had, and when it held.

An order lands again and again; landings that change nothing continue a state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.parts import BUCKET, read_buckets, update_buckets

TIMES = ("version", "valid_from", "valid_to")


def order_states(landings: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row for each state of each order, from ``landings`` with ``order_id`` and ``loaded_at``.

    A landing that differs from the one before in any column begins a state,
    even one seen earlier. ``valid_to`` is when the next state begins, null for
    the last. Repeated landings change nothing, because equal ones continue a
    state. ``within`` names columns by which the rows are already dealt out.
    """
    columns = [c for c in landings.columns if c not in ("loaded_at", *within)]
    order = Window.partitionBy(*within, "order_id").orderBy("loaded_at")
    state = F.struct(*columns)
    begun = landings.withColumn("__same", state.eqNullSafe(F.lag(state).over(order))).where("not __same")
    return begun.select(*columns, F.row_number().over(order).alias("version"), F.col("loaded_at").alias("valid_from"),
                        F.lead("loaded_at").over(order).alias("valid_to"), *within)


def extend_history(landings: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Add ``landings`` to the history stored at ``path``, or begin one; returns the whole history.

    The landings must not be older than those already in the history, but may
    repeat them. Orders are stored in buckets, of which only those with a new
    landing are rewritten: a stored state counts as a landing at its beginning,
    so the states are found as from all landings. The result is the same.
    """
    def rebuild(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if stored is not None:
            incoming = incoming.unionByName(stored.withColumn("loaded_at", F.col("valid_from")).drop(*TIMES))
        return order_states(incoming.repartition(BUCKET), (BUCKET,))

    update_buckets(landings, path, ["order_id"], rebuild, buckets)
    return read_buckets(landings.sparkSession, path)
