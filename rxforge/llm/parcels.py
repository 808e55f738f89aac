"""Group word-sized records by key without the overhead of one Spark row per record.

Shuffling a row costs about 30 bytes and a microsecond, several times the cost of the word it
represents. Each task therefore packs its records for a group into a single row of compressed
columns, a packed message. Spark groups these rows, and each group is processed with NumPy.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxforge.llm.arrays import run_starts, mix64

Records = dict[str, np.ndarray]

# Bytes of text per block. With one group per block, each group has about a million records.
BLOCK_BYTES = 8 << 20

_PACKED_COLUMN_TYPE = pa.struct(
    {
        "name": pa.string(),
        "dtype": pa.string(),
        "first_value": pa.binary(),
        "varying_bytes": pa.binary(),
        "data": pa.binary(),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "kind": pa.string(),
        "size": pa.int64(),
        "columns": pa.list_(_PACKED_COLUMN_TYPE),
        "amount": pa.float64(),
    }
)


@dataclass(frozen=True)
class Message:
    """Records of one kind, with either a single destination group or one per record."""

    kind: str
    to: np.ndarray | int
    records: Records


@dataclass(frozen=True)
class PartialTotal:
    """One task's contribution to a corpus-wide sum."""

    kind: str
    amount: float


class Inbox:
    """The packed messages received by one group."""

    def __init__(self, messages: pa.Table):
        self.group: int = messages["group"][0].as_py()
        self.kinds: set[str] = set(messages["kind"].unique().to_pylist())
        self._parcels = messages

    def __getitem__(self, kind: str) -> Records:
        """Return all records of a kind with their `sender`, sorted by sender, then send order."""
        messages = self._parcels.filter(
            pc.equal(self._parcels["kind"], kind)
        ).to_pylist()
        batches = [
            {
                column["name"]: _unpack_column(column, message["size"])
                for column in message["columns"]
            }
            for message in messages
        ]
        batches.sort(key=lambda batch: batch["sender"][0])
        records = {
            name: np.concatenate([batch[name] for batch in batches])
            for name in batches[0]
        }
        senders = records["sender"]
        return (
            records
            if _is_ascending(senders)
            else take(records, _stable_argsort(senders))
        )

    def keep(self, kinds: Iterable[str]) -> Iterator[Message]:
        """Forward records to this same group for use in a later stage."""
        return (Message(kind, self.group, self[kind]) for kind in kinds)

    def reply(self, kind: str, requests: Records, **responses: np.ndarray) -> Message:
        """Build a message with one response per request. Senders reorder them with `answers`."""
        return Message(kind, requests["sender"], responses)

    def answers(self, kind: str, destinations: np.ndarray) -> Records:
        """Return responses in request order, given the destination group of each request."""
        response_indices = np.empty(len(destinations), np.int64)
        response_indices[_stable_argsort(destinations)] = np.arange(len(destinations))
        return {
            name: column[response_indices]
            for name, column in self[kind].items()
            if name != "sender"
        }


InboxHandler = Callable[[Inbox], Iterable[Message | PartialTotal]]


@dataclass(frozen=True)
class Post:
    """Routes records between roughly `groups` groups, whose ids may be sequential or random.

    Each task sends to at most about `fan_out` groups. With more groups than that, records are
    shuffled in multiple hops, first to buckets covering a range of groups and then onward, so
    packed messages stay large regardless of corpus size.
    """

    groups: int
    fan_out: int = 1024

    @classmethod
    def for_texts(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Post":
        """Create a router with one group per block of the `text` column, and at least four."""
        total_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(max(total_bytes // block_bytes + 1, 4))

    def send(
        self,
        df: DataFrame,
        handler: Callable[[Iterator[pa.RecordBatch]], Iterable[Message | PartialTotal]],
    ) -> DataFrame:
        """Apply `handler` to each partition of `df` and return its output as packed messages."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for item in handler(batches):
                yield from self._wrap([item], 0, self._strides()[0]).to_batches()

        return df.mapInArrow(process_partition, from_arrow_schema(_MESSAGE_SCHEMA))

    def exchange(self, handler: InboxHandler, *message_dfs: DataFrame) -> DataFrame:
        """Apply `handler` to each group's inbox and return its output as packed messages."""
        return self._apply(handler, self._deliver(message_dfs), self._strides()[0])

    def receive(
        self, handler: Callable[[Inbox], pa.Table], schema: str, *message_dfs: DataFrame
    ) -> DataFrame:
        """Apply `handler` to each group's inbox and return regular rows with the given schema."""
        grouped = self._deliver(message_dfs).groupBy("group")
        return grouped.applyInArrow(lambda table: handler(Inbox(table)), schema)

    def _strides(self) -> list[int]:
        """Return the number of groups per range at each shuffle hop. The last is always 1."""
        strides = [1]
        while strides[0] * self.fan_out < self.groups:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _deliver(self, message_dfs: Iterable[DataFrame]) -> DataFrame:
        def forward_messages(inbox: Inbox) -> Iterator[Message]:
            for kind in inbox.kinds:
                records = inbox[kind]
                yield Message(kind, records.pop("addressee"), records)

        routed_df = reduce(DataFrame.unionAll, message_dfs).where(F.isnotnull("group"))
        for stride in self._strides()[1:]:
            routed_df = self._apply(forward_messages, routed_df, stride)
        return routed_df

    def _apply(
        self, handler: InboxHandler, messages_df: DataFrame, stride: int
    ) -> DataFrame:
        def process_group(table: pa.Table) -> pa.Table:
            inbox = Inbox(table)
            return self._wrap(handler(inbox), inbox.group, stride)

        return messages_df.groupBy("group").applyInArrow(
            process_group, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def _wrap(
        self, items: Iterable[Message | PartialTotal], sender: int, stride: int
    ) -> pa.Table:
        rows = []
        for item in items:
            if isinstance(item, PartialTotal):
                rows.append({"kind": item.kind, "amount": float(item.amount)})
            else:
                rows += self._parcels(item, sender, stride)
        return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)

    def _parcels(self, message: Message, sender: int, stride: int) -> Iterator[dict]:
        size = len(next(iter(message.records.values())))
        if not size:
            return
        records = dict(message.records)
        next_hops = np.atleast_1d(np.asarray(message.to, np.int64))
        if stride > 1:
            # Each range has as many buckets as groups; the destination and sender ids select one.
            records["addressee"], group_indices = (
                np.full(size, next_hops),
                next_hops % self.groups,
            )
            next_hops = (
                group_indices
                - group_indices % stride
                + (int(group_indices.sum()) + sender) % stride
            )
        if not _is_ascending(next_hops):
            order = _stable_argsort(next_hops)
            next_hops = next_hops[order]
            records = take(records, order)
        starts = run_starts(next_hops).tolist()
        for start, end in zip(starts, [*starts[1:], size]):
            batch = {"sender": np.array([sender]), **take(records, slice(start, end))}
            packed = [_pack_column(name, column) for name, column in batch.items()]
            yield {
                "group": next_hops[start],
                "kind": message.kind,
                "size": end - start,
                "columns": packed,
            }


def get_block_group(block_id: int) -> int:
    """Return the group that receives replies for a text block, given any unique id for it."""
    return int(mix64(np.array([block_id + 1]))[0]) >> 1


def filter_by_kind(messages_df: DataFrame, *kinds: str) -> DataFrame:
    return messages_df.where(F.col("kind").isin(*kinds))


def totals(messages_df: DataFrame) -> dict[str, float]:
    """Sum the `PartialTotal` amounts by kind."""
    grouped = messages_df.where(F.isnotnull("amount")).groupBy("kind")
    exact_sums_df = grouped.agg(
        F.sum(F.col("amount").cast("decimal(38,6)")).cast("double")
    )
    return dict(exact_sums_df.collect())


def take(records: Records, indexer: np.ndarray | slice) -> Records:
    return {name: column[indexer] for name, column in records.items()}


def _is_ascending(groups: np.ndarray) -> bool:
    return np.all(groups[:-1] <= groups[1:])


def _stable_argsort(groups: np.ndarray) -> np.ndarray:
    # Downcast first, since NumPy sorts narrow integers in linear time.
    return np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )


def _pack_column(name: str, column: np.ndarray) -> dict:
    """Encode a column as its first value plus each varying byte plane, compressed separately."""
    bits = column.view(f"u{column.itemsize}")
    varying_bits = np.bitwise_or.reduce(bits, keepdims=True) ^ np.bitwise_and.reduce(
        bits
    )
    varying_bytes = np.flatnonzero(varying_bits.view(np.uint8)).tolist()
    planes = (
        column.view(np.uint8)[position :: column.itemsize].copy()
        for position in varying_bytes
    )
    return {
        "name": name,
        "dtype": column.dtype.str,
        "first_value": column[:1].tobytes(),
        "varying_bytes": bytes(varying_bytes),
        "data": b"".join(pa.compress(plane, "zstd", asbytes=True) for plane in planes),
    }


def _unpack_column(packed: dict, size: int) -> np.ndarray:
    column = np.full(size, np.frombuffer(packed["first_value"], packed["dtype"])[0])
    if varying_bytes := packed["varying_bytes"]:
        planes = np.frombuffer(
            pa.decompress(packed["data"], size * len(varying_bytes), "zstd"), np.uint8
        )
        for position, plane in zip(varying_bytes, planes.reshape(-1, size)):
            column.view(np.uint8)[position :: column.itemsize] = plane
    return column
