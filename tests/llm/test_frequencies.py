import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from offerloom.llm import frequencies
from offerloom.llm.frequencies import MAX_FAN_OUT, DistributedCounter
from tests.support import collect_sorted_rows


def make_hash_blocks(n_blocks):
    """Generate Zipf-distributed hash blocks with a few hot keys and many singletons. The second block is empty."""
    rng = np.random.default_rng(0)
    pool = np.append(np.uint64([0, 2**64 - 1]), rng.integers(0, 2**64, 3000, np.uint64))
    return [
        pool[(rng.zipf(1.3, 0 if block == 1 else 500) - 1) % len(pool)]
        for block in range(n_blocks)
    ]


def query_frequencies(spark, counter, blocks):
    requests = pa.concat_tables(map(counter.ask, range(len(blocks)), blocks))
    # Spark stops reading a local Arrow table at its first empty chunk.
    return counter.answer(spark.createDataFrame(requests.combine_chunks()))


@pytest.mark.parametrize(
    "census",
    [
        DistributedCounter(1, 1),
        DistributedCounter(9, 1),
        DistributedCounter(3, 2),
        DistributedCounter(2, 3),
    ],
    ids=str,
)
def test_frequency_classes_match_local_counts_for_any_hop_count(
    spark, monkeypatch, census
):
    monkeypatch.setattr(frequencies, "MAX_TASKS", 4)
    blocks = make_hash_blocks(census.n_blocks)
    responses = query_frequencies(spark, census, blocks).toArrow()
    counts = Counter(np.concatenate(blocks).tolist())
    for block, hashes in enumerate(blocks):
        actual = census.classes(hashes, responses.filter(pc.field("asker") == block))
        assert actual.tolist() == [
            int(4 * math.log2(counts[value])) for value in hashes.tolist()
        ]


def test_arrays_per_sender_and_receiver_are_bounded_by_fan_out(spark, monkeypatch):
    counter = DistributedCounter(3, 2)
    original_repartition = DataFrame.repartitionById
    shuffled_dfs = []
    monkeypatch.setattr(
        DataFrame,
        "repartitionById",
        lambda df, *args: shuffled_dfs.append(df) or original_repartition(df, *args),
    )
    query_frequencies(spark, counter, make_hash_blocks(counter.n_blocks))
    assert len(shuffled_dfs) == 3
    for df in shuffled_dfs:
        for ids in zip(*collect_sorted_rows(df, "asker", "receiver")):
            assert max(Counter(ids).values()) == counter.fan_out


@pytest.mark.parametrize(
    ("n_blocks", "expected"),
    [
        (1, (1, 1)),
        (MAX_FAN_OUT, (MAX_FAN_OUT, 1)),
        (MAX_FAN_OUT + 1, (65, 2)),
        (12_500_000, (3536, 2)),
    ],
)
def test_adds_hop_only_when_max_fan_out_is_exceeded(n_blocks, expected):
    assert DistributedCounter.of(n_blocks) == DistributedCounter(*expected)
