"""Order state and daily revenue that follow the live stream, batch by batch."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from soukflow.operators import state_merge


def order_state_follower(store: str, root: str) -> Callable[[SparkSession, str], None]:
    """A callback for the live stream that merges each batch landed in ``store`` into the tables below ``root``.

    It knows from the stored deliveries which batches came before, so it goes on
    after a restart.  A batch that comes again changes nothing.
    """

    def follow(spark: SparkSession, batch: str) -> None:
        deliveries = state_merge.Deliveries.stored(spark, os.path.join(root, "deliveries"))
        deliveries.resolve(store, batch)
        state_merge.merge_order_state(deliveries, batch, root, with_daily=True)

    return follow
