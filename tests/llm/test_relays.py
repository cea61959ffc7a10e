"""Tests that multi-hop routing delivers the same records as direct sends, with a bounded message count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.relays import Post, sizes_to_offsets

FIELDS = {"lengths": "<u2"}
NUM_GROUPS = 30


def group_by_recipient(tables):
    messages = pa.concat_tables(tables)
    return {
        group: messages.filter(pc.field("recipient") == group)
        for group in set(messages["recipient"].to_pylist())
    }


def send_records(router, sender, records):
    outgoing = sorted(record[1:] for record in records if record[0] == sender)
    recipients, lengths = (
        np.array([(recipient, len(content)) for recipient, content in outgoing], int)
        .reshape(-1, 2)
        .T
    )
    content = np.frombuffer(b"".join(content for _, content in outgoing), np.uint8)
    return router.send(sender, recipients, lengths, lengths=lengths, content=content)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.tuples(
            st.integers(0, NUM_GROUPS - 1),
            st.integers(0, NUM_GROUPS - 1),
            st.binary(max_size=5),
        ),
        min_size=1,
    ),
    st.sampled_from([2, 4, 6, NUM_GROUPS]),
)
def test_delivers_every_record_and_preserves_sender(records, fan_out):
    router = Post.among(NUM_GROUPS, fan_out, FIELDS)
    received = []
    messages_by_group = group_by_recipient(
        [send_records(router, sender, records) for sender in range(NUM_GROUPS)]
    )
    for hop in range(1, router.hops):
        messages_by_group = group_by_recipient(
            [
                router.relay(hop, group, messages)
                for group, messages in messages_by_group.items()
            ]
        )
    for group, messages in messages_by_group.items():
        assert len(messages) <= fan_out
        contents = np.split(
            router.read(messages, "content"),
            sizes_to_offsets(router.read(messages, "lengths"))[1:-1],
        )
        senders = router.senders(messages, "lengths")
        received += [
            (sender, group, content.tobytes())
            for sender, content in zip(senders, contents, strict=True)
        ]
    assert Counter(received) == Counter(records)


@pytest.mark.parametrize("terabytes", [1, 100])
def test_message_count_and_overhead_per_block_are_bounded_at_scale(terabytes):
    num_groups = terabytes * 10**12 // (8 << 20)
    num_records = 500_000
    router = Post.among(num_groups, 4096, FIELDS)
    sent = router.send(
        num_groups - 1,
        np.random.default_rng(1).integers(num_groups, size=num_records),
        lengths=np.ones(num_records),
    )
    assert router.hops == 2
    for messages in (sent, router.relay(1, 7, sent)):
        assert len(messages) <= 4096 and messages.nbytes < 6.2 * num_records


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError):
        Post.among(NUM_GROUPS, 1, FIELDS)
