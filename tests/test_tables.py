from pathlib import Path

import pytest

from offerloom.sources import tables
from offerloom.sources.schemas import ID, TEXT, SchemaError, columns
from offerloom.sources.tables import TableSpec, TableSet
from tests.support import make_df, collect_sorted_rows

SCHEMA = columns(k=ID, v=TEXT)
LAYOUTS = {
    "log": TableSpec(SCHEMA),
    "keyed": TableSpec(SCHEMA, key=["k"]),
    "split": TableSpec(SCHEMA, split_by="v"),
}


@pytest.fixture
def store(spark, tmp_path):
    return TableSet(spark, str(tmp_path), LAYOUTS)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k v", values)


def test_unwritten_table_is_empty(store):
    assert (store.read("log").schema, store.read("log").count()) == (SCHEMA, 0)


def test_failed_transaction_leaves_all_tables_unchanged(store, rows):
    with store.change() as txn:
        txn.replace("log", rows((1, "old")))
    with pytest.raises(SchemaError), store.change("second") as txn:
        txn.replace("log", rows((2, "new")))
        assert collect_sorted_rows(store.read("log")) == [(1, "old")]
        txn.append("split", rows((3, "x")).drop("v"))
    assert collect_sorted_rows(store.read("log")) == [(1, "old")]
    assert not store.is_done("second")
    (orphan_dir,) = store.unused_folders()
    assert Path(orphan_dir).name.startswith("000002-")


def test_committing_a_step_marks_earlier_steps_done(store):
    with store.change("stream", step=3):
        pass
    assert [store.is_done("stream", step) for step in (2, 3, 4)] == [True, True, False]


def test_concurrent_write_conflict_fails_later_commit(store, rows):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.append("log", rows((1, "slower")))
        with store.change() as fast_txn:
            fast_txn.append("log", rows((2, "faster")))
    assert collect_sorted_rows(store.read("log")) == [(2, "faster")]


def test_upsert_replaces_and_deletes_by_key_across_compactions(
    store, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    steps = [
        (
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
            9,
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        ),
        ([(1, "e")], 2, [(1, "e"), (3, "d")]),
        ([(2, "f"), (2, "g")], 1, [(2, "f"), (2, "g"), (3, "d")]),
        ([(3, "h")], 3, [(2, "f"), (2, "g"), (3, "h")]),
    ]
    for updates, deleted_key, expected in steps:
        with store.change() as txn:
            txn.upsert("keyed", rows(*updates), removed=rows((deleted_key, "")))
        assert collect_sorted_rows(store.read("keyed")) == expected
    assert len(store.current().revisions["keyed"]) == 1
    assert collect_sorted_rows(store.previous().read("keyed")) == steps[-2][2]


def test_repeated_appends_are_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for i in range(5):
        with store.change() as txn:
            assert collect_sorted_rows(txn.append("log", rows((i, "x")))) == [(i, "x")]
    assert collect_sorted_rows(store.read("log")) == [(i, "x") for i in range(5)]
    assert len(store.current().folders["log"]) == 2


def test_append_unseen_skips_existing_rows(store, rows):
    with store.change() as txn:
        txn.append("log", rows((1, "a"), (2, None)))
        appended_df = txn.append_unseen(
            "log", rows((1, "a"), (2, None), (2, "b")), ["k", "v"]
        )
    assert collect_sorted_rows(appended_df) == [(2, "b")]
    assert store.read("log").count() == 3


def test_partitions_are_dropped_by_exact_value(store, rows):
    values = ["0.0", "0.0 ", "0.0\n", "0.00", "", "a/b=c", "É" * 300]
    with store.change() as txn:
        txn.append("split", rows(*enumerate(values)))
        for n_dropped, value in enumerate(values, start=1):
            txn.drop_part("split", value)
            assert [
                text for _, text in collect_sorted_rows(txn.read("split"))
            ] == values[n_dropped:]
