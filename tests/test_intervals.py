import itertools
import random

from offerloom.functions import intervals
from tests.support import make_df, collect_sorted_rows


def make_random_intervals(seed, count):
    rng = random.Random(seed)
    starts = [0, *(rng.randrange(200) for _ in range(count))]
    return [
        (n, rng.randrange(4), start, start + rng.choice([1, 2, 7, 64, 90]))
        for n, start in enumerate(starts)
    ]


def test_spans_extend_across_tick_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(intervals, "TICKS_PER_BLOCK", 8)
    rng, events, expected = random.Random(0), [], []
    for group, count in enumerate([1, 5, 150]):
        group_events = [
            *(
                (tick, rng.choice([None, 1, 1, 2]))
                for tick in sorted(rng.sample(range(300), count))
            ),
            (300, None),
        ]
        events += [(group, *event) for event in group_events]
        change_points = [
            next(run)
            for _, run in itertools.groupby(group_events, lambda event: event[1])
        ]
        expected += [
            (group, start, value, end)
            for (start, value), (end, _) in itertools.pairwise(change_points)
            if value
        ]
    assert (
        collect_sorted_rows(
            intervals.spans(make_df(spark, "g tick v", events), "g", "v"),
            "g",
            "start",
            "v",
            "end",
        )
        == expected
    )


def test_lowest_at_returns_min_value_of_intervals_covering_each_tick(spark):
    rows = make_random_intervals(1, 12)
    result_df = intervals.lowest_at(
        spark.range(300).toDF("tick"), make_df(spark, "n v start end", rows), "v"
    )
    min_values = [
        min(
            (value for _, value, start, end in rows if start <= tick < end),
            default=None,
        )
        for tick in range(300)
    ]
    assert collect_sorted_rows(result_df) == list(enumerate(min_values))


def test_intersect_intervals_returns_each_overlap_with_matching_value_once(spark):
    left = make_random_intervals(2, 40)
    right = make_random_intervals(3, 40)
    result_df = intervals.intersect_intervals(
        *(make_df(spark, "n v start end", rows) for rows in (left, right)), "v"
    )
    intersections = [
        (a[0], a[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in left
        for b in right
        if a[1] == b[1]
    ]
    assert collect_sorted_rows(result_df) == sorted(
        row for row in intersections if row[2] < row[3]
    )
