import random
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from offerloom.functions import graph
from offerloom.functions.draws import random_index
from offerloom.functions.joins import null_safe_join, skew_join, tiled_join
from offerloom.functions.lineage import (
    materialize,
    scratch_space,
    get_shared_folder,
    run_concurrently,
)
from offerloom.functions.ranking import with_row_index, top_by_mean_rank, weighted_rank
from offerloom.functions.text import folded
from offerloom.functions.times import utc_date
from tests.support import make_df, collect_sorted_rows, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("counts", "mean_ranks"),
    [
        ([9, 7, 7, 7, 7, 1], [1, 3.5, 3.5, 3.5, 3.5]),
        ([5] * 7, [4] * 7),
        ([5] * 8, []),
        ([9, 8, 3, 3, 3, 3, 3], [1, 2]),
    ],
)
def test_top_by_mean_rank_keeps_or_drops_tied_rows_together(spark, counts, mean_ranks):
    df = make_df(spark, "g n", [(1, count) for count in counts])
    assert [
        rank
        for (rank,) in collect_sorted_rows(
            top_by_mean_rank(df, ["g"], [desc("n")], 4), "mean_rank"
        )
    ] == mean_ranks


def test_weighted_rank_accumulates_across_range_partitions_of_large_group(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, 1, 1, 1, n]), n, rng.randrange(1, 4))
        for n in range(300)
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = weighted_rank(
            make_df(spark, "g n weight", rows), ["g"], [desc("n")], "weight", "rank"
        )
    expected = [
        (n, 1 + sum(other[2] for other in rows[n + 1 :] if other[0] == group))
        for group, n, _ in rows
    ]
    assert collect_sorted_rows(ranked_df, "n", "rank") == expected


def test_row_index_is_contiguous_and_ordered_across_partitions(spark):
    values = random.Random(0).sample(range(-(2**40), 2**40), 500)
    with session_settings(spark, NO_COALESCE_CONF):
        indexed_df, count = with_row_index(
            make_df(spark, "value", zip(values)), ["value"], "place"
        )
    assert count == 500
    assert collect_sorted_rows(indexed_df, "place", "value") == list(
        enumerate(sorted(values))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = make_df(spark, "k a", [(1, "x"), (1, "y"), (2, "z"), (None, "n")])
    right = make_df(spark, "k b", [(1, 10), (1, 11), (3, 30), (None, 0)])
    assert collect_sorted_rows(skew_join(left, right, "k", how)) == collect_sorted_rows(
        left.join(right, "k", how)
    )


def test_null_keys_match_each_other_but_not_zero(spark):
    left = make_df(spark, "k a", [(None, 1), (0, 2)])
    right = make_df(spark, "k b", [(None, 3), (5, 4)])
    assert collect_sorted_rows(null_safe_join(left, right, ["k"])) == [(None, 1, 3)]


def test_tiled_join_distributes_hot_key_and_matches_regular_join(spark):
    left = make_df(
        spark, "k a", [*((0, n) for n in range(90)), (1, 0), (1, 0), (2, 0), (None, 0)]
    )
    right = make_df(
        spark, "k b", [*((0, n) for n in range(70)), (1, 5), (3, 0), (None, 0)]
    )
    joined_df = tiled_join(left, right, "k", stripe_rows=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(left.join(right, "k"))
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_connected_components_converges_quickly_on_long_chains_and_large_stars(
    spark, monkeypatch
):
    rng = random.Random(0)
    ascending = list(range(1000))
    shuffled = rng.sample(range(2000, 3000), 1000)
    star = list(range(4000, 5000))
    edges = [
        *zip(ascending, ascending[1:]),
        *zip(shuffled, shuffled[1:]),
        *((star[500], node) for node in star),
    ]
    edges_df = make_df(
        spark,
        "high low",
        [(max(edge), min(edge)) for edge in edges if len(set(edge)) == 2],
    )
    materialize_calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialize_calls.append(df) or materialize(df)
    )
    with session_settings(spark, NO_COALESCE_CONF):
        components = collect_sorted_rows(graph.connected_components(edges_df))
    assert components == [
        (node, min(nodes))
        for nodes in (ascending, shuffled, star)
        for node in sorted(nodes)[1:]
    ]
    assert 2 < len(materialize_calls) <= 12


def test_random_index_is_uniform_and_deterministic_per_seed(spark):
    def sample_indexes(seed):
        return collect_sorted_rows(
            spark.range(6000).select(
                "id", random_index(6, seed, "test", "id").alias("face")
            )
        )

    assert sample_indexes(1) == sample_indexes(1) != sample_indexes(2)
    index_counts = Counter(index for _, index in sample_indexes(1))
    assert sorted(index_counts) == list(range(6))
    assert all(880 < count < 1120 for count in index_counts.values())


def test_text_normalization_only_strips_accents_lowercases_and_trims_spaces(spark):
    df = make_df(
        spark, "n text", enumerate([" São JOÃO ", "São", "\tSão", "Øst", "", None])
    )
    normalized = [
        text for _, text in collect_sorted_rows(df.select("n", folded("text")))
    ]
    assert normalized == ["sao joao", "sao", "\tsao", "øst", "", None]


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]
    dates = collect_sorted_rows(
        make_df(spark, "at", zip(timestamps)).select(utc_date("at"))
    )
    assert dates == [(date(1969, 12, 31),), (date(2024, 3, 1),)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(get_shared_folder(spark).removeprefix("file:") in file for file in files)


def test_scratch_space_removes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        (scratch_df,) = run_concurrently(spark, materialize, [spark.range(3)])
        files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
        assert files[0].exists()
    assert not files[0].exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
