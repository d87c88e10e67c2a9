"""Shuffle integer rows between tasks as packed messages that stay large regardless of the task count.

In a direct all-to-all exchange, messages shrink as the data grows, until each holds a single row. Above
``DIRECT_RECEIVERS`` receivers, the shuffle therefore uses two hops. Each sender partitions its rows across about
``sqrt(num_receivers)`` hubs. Each hub merges the messages of about that many senders and repacks them by receiver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shotlake.llm.arrays import Ragged, mix, run_offsets
from shotlake.llm.packing import pack, unpack_each

PARCELS = "address long, sender long, parcel binary"
DIRECT_RECEIVERS = 256


class ShuffleRoute:
    """A direct or two-hop shuffle between senders and receivers with unique ids. Their counts may be estimates."""

    def __init__(self, num_senders: int, num_receivers: int):
        self.hubs = math.isqrt(num_receivers) if num_receivers > DIRECT_RECEIVERS else 0
        self._pools = 1 + num_senders // max(self.hubs, 1)

    def send(
        self, sender: int, addresses: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.Table:
        """Pack rows by destination into messages with the ``PARCELS`` schema.

        Runs inside a task. Each sender's row order is preserved.
        """
        if not self.hubs:
            return _pack_messages(sender, addresses, columns)
        # Rows beyond a hub's quota overflow to the next hubs, so a hot key cannot overload a single hub.
        order = np.argsort(addresses, kind="stable")
        positions = np.empty(len(addresses), np.int64)
        positions[order] = Ragged(order, run_offsets(addresses[order])).positions()
        salt = positions // (1 + len(addresses) // self.hubs)
        base_hubs = mix(addresses.view(np.uint64)).view(np.int64) % self.hubs
        return _pack_messages(
            sender, (base_hubs + salt) % self.hubs, [*columns, addresses]
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Forward messages through any hubs, so the result can be grouped by the final receiver's ``address``."""
        if not self.hubs:
            return parcels
        pooled = parcels.withColumn(
            "sender", xxhash64("address", pmod(xxhash64("sender"), lit(self._pools)))
        )
        return pooled.groupBy("address", "sender").applyInArrow(
            _forward_messages, PARCELS
        )


def unpack_messages(parcels: pa.Table) -> np.ndarray:
    """Unpack and concatenate one or more messages into a matrix with one row per packed column."""
    return np.hstack(unpack_each(parcels["parcel"]))


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of Arrow scalars, without converting its large values to Python objects."""
    for batch in batches:
        yield from (dict(zip(batch.column_names, row)) for row in zip(*batch.columns))


def _forward_messages(parcels: pa.Table) -> pa.Table:
    *columns, addresses = unpack_messages(parcels)
    return _pack_messages(parcels["sender"][0].as_py(), addresses, columns)


def _pack_messages(
    sender: int, addresses: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(addresses[order])
    packed = [
        pack([column[order[start:end]] for column in columns])
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "address": addresses[order[offsets[:-1]]],
            "sender": np.full(len(packed), sender),
            "parcel": pa.array(packed, pa.binary()),
        }
    )
