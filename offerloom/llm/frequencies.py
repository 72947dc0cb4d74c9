"""Look up the corpus-wide frequency of each block's hashes without materializing a row per hash.

Each block counts its hashes locally and sends each bucket a request with one packed array of 32-bit fingerprints. Each
bucket sums the counts and responds with one byte per fingerprint. A hash is shuffled once per sender, regardless of its
frequency. Hashes that collide on both bucket and fingerprint only have their frequency overestimated.

On a large corpus, an all-to-all exchange between blocks and buckets would produce a quadratic number of tiny arrays.
Above `MAX_FAN_OUT` blocks, requests are therefore routed through relays. A relay pre-aggregates the counts of a few
senders, forwards the sums to a few buckets, and routes the responses back. Relays do not change the responses.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from offerloom.llm.text.ragged import RaggedArray

# With 8 MB blocks, one hop supports 32 GB of text and two hops support 128 TB.
MAX_FAN_OUT = 1 << 12
# Above this limit, multiple blocks share a task and are processed sequentially.
MAX_TASKS = 1 << 15
MAX_FREQUENCY_CLASS = 127

REQUEST_SCHEMA = "asker int, receiver int, prints binary, counts binary"
RESPONSE_SCHEMA = "asker int, receiver int, classes binary"


@dataclass(frozen=True)
class DistributedCounter:
    """Hash counter that routes requests to buckets in `n_hops` hops, with at most `fan_out` receivers per sender."""

    fan_out: int
    n_hops: int

    @classmethod
    def of(cls, min_blocks: int) -> DistributedCounter:
        """Create a counter for at least `min_blocks` blocks, minimizing the hop count first and then the fan-out."""
        n_hops = next(
            count for count in itertools.count(1) if MAX_FAN_OUT**count >= min_blocks
        )
        return cls(
            next(count for count in itertools.count(1) if count**n_hops >= min_blocks),
            n_hops,
        )

    @property
    def n_blocks(self) -> int:
        """The number of blocks, which is also the number of buckets and of relays between consecutive hops."""
        return self.fan_out**self.n_hops

    def grouped(self, df: DataFrame, number: str) -> GroupedData:
        """Group by the block, relay or bucket id in column `number`, distributing the ids evenly across partitions."""
        return df.repartitionById(min(self.n_blocks, MAX_TASKS), number).groupBy(number)

    def ask(self, block: int, hashes: np.ndarray) -> pa.Table:
        """Build the `REQUEST_SCHEMA` rows for a block's 64-bit hashes, counting every occurrence."""
        return self._questions(
            block, *np.unique(self._keys(hashes), return_counts=True), hop=1
        )

    def answer(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        """Return one `RESPONSE_SCHEMA` row for each request at the given hop."""
        by_receiver = self.grouped(requests, "receiver")
        if hop == self.n_hops:
            return by_receiver.applyInArrow(_respond_for_bucket, RESPONSE_SCHEMA)

        def forward_requests(asked: pa.Table) -> pa.Table:
            keys, _, totals = _sum_fingerprint_counts(asked, np.int64)
            return self._questions(asked["receiver"][0].as_py(), keys, totals, hop + 1)

        def relay_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
            _, places, _ = _sum_fingerprint_counts(asked, np.int64)
            return _build_responses(asked, places, _classes_in_key_order(responses))

        next_hop_responses = self.answer(
            by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return by_receiver.cogroup(
            self.grouped(next_hop_responses, "asker")
        ).applyInArrow(relay_responses, RESPONSE_SCHEMA)

    def classes(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the frequency class of each hash a block requested: 0 for one occurrence, plus 4 per doubling."""
        return _classes_in_key_order(responses)[
            np.unique(self._keys(hashes), return_inverse=True)[1]
        ]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build a key per hash, with the bucket in the high 32 bits and the fingerprint in the low 32 bits."""
        buckets = (hashes >> np.uint64(32)) * np.uint64(self.n_blocks) >> np.uint64(32)
        return (buckets << np.uint64(32) | hashes.astype(np.uint32)).view(np.int64)

    def _questions(
        self, asker: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> pa.Table:
        """Pack sorted keys into one request per receiver.

        On the last hop the receiver is the bucket itself, so only the fingerprints are sent. In base `fan_out`, a
        receiver id takes its first `hop` digits from the bucket id and the rest from the sender id (`asker`). Sorted
        keys are therefore also sorted by receiver.
        """
        stride = self.fan_out ** (self.n_hops - hop)
        routes = (keys >> 32).astype(np.int32) // stride * stride + asker % stride
        receivers, lengths = np.unique(routes, return_counts=True)
        fingerprints = keys.astype(np.uint32) if hop == self.n_hops else keys
        counts = counts.clip(max=np.iinfo(np.uint32).max).astype(np.uint32)
        return pa.table(
            {
                "asker": np.full(len(receivers), asker, np.int32),
                "receiver": receivers,
                "prints": RaggedArray.of_lengths(fingerprints, lengths).to_binary(),
                "counts": RaggedArray.of_lengths(counts, lengths).to_binary(),
            }
        )


def _sum_fingerprint_counts(
    asked: pa.Table, dtype: type
) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return the distinct fingerprints in the requests, each request's indices into them, and their total counts."""
    fingerprints = RaggedArray.from_binary(asked["prints"], dtype)
    distinct, inverse = np.unique(fingerprints.values, return_inverse=True)
    return (
        distinct,
        fingerprints.holding(inverse),
        np.bincount(
            inverse, RaggedArray.from_binary(asked["counts"], np.uint32).values
        ),
    )


def _respond_for_bucket(asked: pa.Table) -> pa.Table:
    _, places, totals = _sum_fingerprint_counts(asked, np.uint32)
    return _build_responses(
        asked,
        places,
        np.minimum(4 * np.log2(totals), MAX_FREQUENCY_CLASS).astype(np.uint8),
    )


def _build_responses(
    asked: pa.Table, places: RaggedArray, frequency_classes: np.ndarray
) -> pa.Table:
    packed = places.holding(frequency_classes[places.values]).to_binary()
    return asked.select(["asker", "receiver"]).append_column("classes", packed)


def _classes_in_key_order(responses: pa.Table) -> np.ndarray:
    return RaggedArray.from_binary(
        responses.sort_by("receiver")["classes"], np.uint8
    ).values
