"""Route small records between numbered row groups, keeping the shuffle row count low for any number of groups.

A *message* is a row sent from one group to another, with an array of records in each binary column. In a direct
all-to-all exchange between millions of groups, each message would hold one record and be dominated by overhead.
Records are therefore routed in *hops*, as in a butterfly network. Each hop swaps one digit of the current group id
with the same digit of the record's *route*. The route starts as the recipient id and so ends up as the sender id.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_BASE_FIELD_DTYPES = {"routes": "<u4", "sizes": "<u4", "content": "u1"}


def binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes of ``content`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert ``sizes`` to contiguous start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class Post:
    """Routes records among ``base ** hops`` groups, each sending and receiving at most ``base`` messages per hop.

    ``fields`` maps each allowed record field to its NumPy dtype. A record may also carry a byte payload in ``content``.
    """

    fields: Mapping[str, str]
    base: int
    hops: int

    @classmethod
    def among(cls, num_groups: int, fan_out: int, fields: Mapping[str, str]) -> "Post":
        """Create a router that connects ``num_groups`` in the fewest hops, with at most ``fan_out`` messages per group."""
        if fan_out < 2:
            raise ValueError("the fan-out must be two or more")
        hops = next(hops for hops in count(1) if fan_out**hops >= num_groups)
        return cls(
            {**fields, **_BASE_FIELD_DTYPES},
            next(base for base in count(1) if base**hops >= num_groups),
            hops,
        )

    def schema(self, *fields: str) -> str:
        """Return the DDL schema of messages whose records have the given ``fields``."""
        routing_fields = (
            []
            if self.hops == 1
            else ["routes", "sizes"] if "content" in fields else ["routes"]
        )
        return ", ".join(
            [
                "recipient int",
                "sender int",
                *(f"{name} binary" for name in (*fields, *routing_fields)),
            ]
        )

    def send(
        self,
        sender: int,
        recipients: np.ndarray,
        sizes: np.ndarray | None = None,
        **fields,
    ) -> pa.Table:
        """Batch records into messages. Each field has one entry per record, except ``content``, which has ``sizes`` bytes.

        Records for the same recipient should be contiguous.
        """
        if self.hops == 1:
            return self._messages(sender, recipients, sizes, fields)
        return self._hop(
            0,
            sender,
            {
                **fields,
                "routes": recipients,
                **({} if sizes is None else {"sizes": sizes}),
            },
        )

    def relay(self, hop: int, group_id: int, messages: pa.Table) -> pa.Table:
        """Perform the given ``hop`` by forwarding the ``messages`` that ``group_id`` received in the previous one."""
        fields = {
            name: self.read(messages, name)
            for name in messages.column_names
            if name in self.fields
        }
        return self._hop(hop, group_id, fields)

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Run the remaining hops on sent ``messages``, so each ``recipient`` is the final destination of its records."""

        def apply_hop(df: DataFrame, hop: int) -> DataFrame:
            grouped = df.groupBy("recipient")
            return grouped.applyInArrow(
                lambda key, table: self.relay(hop, key[0].as_py(), table), df.schema
            )

        for hop in range(1, self.hops):
            messages = apply_hop(messages, hop)
        return messages

    def read(self, messages: pa.Table, field_name: str) -> np.ndarray:
        """Decode one field of all records in ``messages`` into a flat array."""
        return np.frombuffer(
            b"".join(messages[field_name].to_numpy()), self.fields[field_name]
        )

    def senders(self, messages: pa.Table, field_name: str) -> np.ndarray:
        """Return the original sender of each entry in a field of delivered ``messages``."""
        if self.hops > 1:
            return self.read(messages, "routes").astype(np.int64)
        entry_counts = (
            pc.binary_length(messages[field_name]).to_numpy()
            // np.dtype(self.fields[field_name]).itemsize
        )
        return np.repeat(messages["sender"].to_numpy(), entry_counts).astype(np.int64)

    def _hop(
        self, hop: int, group_id: int, fields: Mapping[str, np.ndarray]
    ) -> pa.Table:
        stride = self.base**hop
        routes = fields["routes"].astype(np.int64)
        deltas = (
            routes // stride % self.base - group_id // stride % self.base
        ) * stride
        sort_order, fields = np.argsort(deltas, kind="stable"), {
            **fields,
            "routes": routes - deltas,
        }

        def reorder_field(name: str) -> np.ndarray:
            if name != "content":
                return fields[name][sort_order]
            return np.frombuffer(
                binary_array(fields[name], sizes_to_offsets(fields["sizes"]))
                .take(sort_order)
                .buffers()[2],
                "u1",
            )

        sorted_fields = {name: reorder_field(name) for name in fields}
        return self._messages(
            group_id,
            group_id + deltas[sort_order],
            sorted_fields.get("sizes"),
            sorted_fields,
        )

    def _messages(
        self,
        sender: int,
        recipients: np.ndarray,
        sizes: np.ndarray | None,
        fields: Mapping,
    ) -> pa.Table:
        """Build one message per run of consecutive equal ``recipients``."""
        run_starts = np.flatnonzero(np.diff(recipients, prepend=-1))
        run_bounds = np.append(run_starts, len(recipients))
        columns = {
            "recipient": pa.array(recipients[run_starts], pa.int32()),
            "sender": np.full(len(run_starts), sender, "i4"),
        }
        for name, values in fields.items():
            values = np.ascontiguousarray(values, self.fields[name])
            byte_offsets = (
                sizes_to_offsets(sizes)[run_bounds]
                if name == "content"
                else run_bounds * values.itemsize
            )
            columns[name] = binary_array(values, byte_offsets)
        return pa.table(columns)
