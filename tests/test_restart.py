"""Tests for locating the commit at which the recovery simulation is interrupted."""

from threading import get_ident

import pytest

from skuloom.operators import gate
from skuloom.plans.ingest import _batches_through_first_accepted
from tests.support import day, item, landed, make_landed_batch, collect_sorted_tuples


@pytest.mark.parametrize(
    ("faulty", "due", "checked"),
    [(2, 3, [16]), (20, 21, [16, 40]), (40, 0, [16, 40, 40])],
)
def test_validation_stops_once_a_valid_batch_is_found(
    spark, monkeypatch, faulty, due, checked
):
    row_counts = []
    original_check = gate.check_landed_rows
    test_thread_id = get_ident()

    def count_and_check(df, *args):
        if get_ident() == test_thread_id:
            row_counts.append(df.count())
        return original_check(df, *args)

    monkeypatch.setattr(gate, "check_landed_rows", count_and_check)
    # The first `faulty` batches each contain a synthetic invalid item.
    items = [[] if i < faulty else item("x") for i in range(40)]
    batches = [
        make_landed_batch(str(i), "a", day(i), {0: [payload]})
        for i, payload in enumerate(items)
    ]
    result_df = _batches_through_first_accepted(*landed(spark, *batches))
    assert sorted(collect_sorted_tuples(result_df, "int(batch_id)")) == [
        (i,) for i in range(due)
    ]
    assert row_counts == checked
