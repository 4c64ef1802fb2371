"""Multi-level request/reply exchange between blocks and merge groups that avoids small messages.

With a direct all-to-all exchange, a corpus of a million blocks would send one entry per message,
and a string present in every block would reach its group a million times. Entries are therefore
routed in levels (Kurpicz, Mehnert, Sanders and Schimek, "Scalable distributed string sorting",
2024). Each level is one grouped shuffle that resolves one digit of the group id. Intermediate
relays merge and deduplicate entries before forwarding them. Replies return through the same relays.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orgpulse.llm.arrays import counts_to_offsets, find_run_offsets
from orgpulse.llm.tasks import binary_array, repartition_and_group, flatten_bytes

MESSAGE_SCHEMA = "sender long, receiver long, size long, content binary"


class MessageHandler(Protocol):
    """Callbacks that process one message type at the relays and merge groups."""

    def pass_on(self, requests: pa.Table, level: int) -> pa.Table:
        """Deduplicate a relay's incoming entries and return its messages for ``level``."""

    def decide(self, requests: pa.Table) -> pa.Table:
        """Compute a merge group's replies."""

    def pass_back(self, requests: pa.Table, replies: pa.Table) -> pa.Table:
        """Build a relay's replies from the replies to the messages it forwarded."""


@dataclass(frozen=True)
class Grid:
    """Routing topology in which block, relay and group ids have ``levels`` digits in base ``fan``."""

    fan: int
    levels: int

    @classmethod
    def covering(cls, num_blocks: int, max_fan_in: int) -> "Grid":
        """Return the grid that fits ``num_blocks`` with the fewest levels, then the lowest fan-in."""
        if max_fan_in < 2:
            raise ValueError("a merge must take at least two runs")
        levels = next(levels for levels in count(1) if max_fan_in**levels >= num_blocks)
        return cls(
            next(fan_in for fan_in in count(1) if fan_in**levels >= num_blocks), levels
        )

    @property
    def size(self) -> int:
        return self.fan**self.levels

    def is_last(self, level: int) -> bool:
        return level == self.levels - 1

    def route(
        self, sender: int, level: int, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split entries sorted by group into messages, and return their receivers and offsets."""
        stride = self.fan ** (self.levels - 1 - level)
        next_hops = groups - groups % stride + sender % stride
        offsets = find_run_offsets(next_hops)
        return next_hops[offsets[:-1]], offsets

    def ask(
        self, requests: DataFrame, handler: MessageHandler, level: int = 0
    ) -> DataFrame:
        """Route ``requests`` and return their replies. Each receiver has at most ``fan`` senders."""
        grouped_requests = repartition_and_group(requests, "receiver")
        if self.is_last(level):
            return grouped_requests.applyInArrow(
                lambda messages: handler.decide(messages), MESSAGE_SCHEMA
            )
        forwarded = grouped_requests.applyInArrow(
            lambda messages: handler.pass_on(messages, level + 1), MESSAGE_SCHEMA
        )
        grouped_replies = repartition_and_group(
            self.ask(forwarded, handler, level + 1), "sender"
        )
        return grouped_requests.cogroup(grouped_replies).applyInArrow(
            lambda messages, replies: handler.pass_back(messages, replies),
            MESSAGE_SCHEMA,
        )


def build_messages(
    sender: int, receivers: Sequence, offsets: Sequence, bodies: Sequence
) -> pa.Table:
    """Build one message per receiver, covering the entries between consecutive offsets."""
    return pa.table(
        {
            "sender": np.full(len(receivers), sender, np.int64),
            "receiver": receivers,
            "size": np.diff(offsets),
            "content": pa.array(bodies, pa.binary()),
        }
    )


def build_replies(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build replies by replacing each request entry with the corresponding item of ``values``."""
    bodies = binary_array(values, counts_to_offsets(requests["size"].to_numpy()))
    return requests.drop_columns("content").append_column("content", bodies)


def flatten_contents(messages: pa.Table) -> np.ndarray:
    return flatten_bytes(messages["content"].combine_chunks())[0]


def sort_by_receiver(replies: pa.Table) -> pa.Table:
    return replies.sort_by("receiver")


def get_receiver(messages: pa.Table) -> int:
    return messages["receiver"][0].as_py()
