"""Starting offsets in the topic for a job's first run."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kafka's sentinel offset values.
LATEST = -1
EARLIEST = -2


@dataclass(frozen=True)
class StartPosition:
    """Starting offsets per topic partition, with a default for unlisted partitions."""

    default: int
    offsets: dict[int, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str, topic: str) -> StartPosition:
        """Parse ``latest``, ``earliest`` or JSON such as ``{"view_log": {"0": 23, "1": -2}}``."""
        sentinel = {"latest": LATEST, "earliest": EARLIEST}.get(text.strip().lower())
        if sentinel:
            return cls(sentinel)
        try:
            topics = json.loads(text)
        except json.JSONDecodeError:
            raise ValueError(f"{text!r} is neither latest, earliest nor JSON") from None
        if (
            not isinstance(topics, dict)
            or list(topics) != [topic]
            or not isinstance(topics[topic], dict)
        ):
            raise ValueError(
                f"expected offsets by partition for the topic {topic!r} alone, got {text!r}"
            )
        for partition, offset in topics[topic].items():
            is_valid_offset = type(offset) is int and EARLIEST <= offset < 2**63
            if not (partition.removeprefix("-").isdecimal() and is_valid_offset):
                raise ValueError(
                    f"{partition!r}: {offset!r} is not a partition number with an offset"
                )
        return cls(
            EARLIEST,
            {int(partition): offset for partition, offset in topics[topic].items()},
        )

    def admits(self, is_new: Column) -> Column:
        """Build a predicate that selects records at or after the starting offsets.

        ``is_new`` indicates whether a record arrived after the job first started.
        """
        if not self.offsets:
            return is_new if self.default == LATEST else F.lit(True)
        offset_map = F.map_from_arrays(
            F.lit(list(self.offsets)), F.lit(list(self.offsets.values()))
        )
        start = F.coalesce(
            F.try_element_at(offset_map, "msg_partition"), F.lit(self.default)
        )
        return F.when(start == LATEST, is_new).otherwise(
            (start == EARLIEST) | (F.col("msg_offset") >= start)
        )
