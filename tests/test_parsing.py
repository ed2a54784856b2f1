"""Tests that raw items and pages are not parsed or shuffled more than necessary."""

from threading import get_ident

import pytest

from skuloom.operators import gate
from skuloom.plans import crawl
from skuloom.scratch import materialize
from skuloom.sources import feeds
from tests.support import (
    day,
    item,
    landed,
    make_landed_batch,
    get_executed_plan,
    collect_sorted_tuples,
)


def test_item_validation_prunes_unused_fields(spark):
    items = [item("x", sku=12.5, name=None), item(7, sku=0, name=["a", 1], price="?")]
    raw_df, _ = landed(spark, make_landed_batch("1", "a", day(0), {0: items}))
    projected_df = gate.parse_and_validate_items(raw_df).selectExpr(
        "external_id", "sku", "name", "size(faults)"
    )
    assert collect_sorted_tuples(projected_df, "*") == [
        ("7", "", '["a",1]', 1),
        ("x", "12.5", "", 0),
    ]
    assert ".source_updated_at" not in get_executed_plan(projected_df)


def single_page_df(spark):
    items_expr = (
        """array('{"external_id":":x"}', '{"external_id":":x"}', ':text') AS items"""
    )
    page_df = spark.range(1).selectExpr(
        "id AS request_id", "id AS page", "'a' AS supplier", items_expr
    )
    return materialize(page_df)


def test_page_validation_uses_single_shuffle(spark):
    validated_df = feeds.check_pages(single_page_df(spark))
    assert get_executed_plan(validated_df).count("Exchange") == 1
    error_counts = collect_sorted_tuples(
        validated_df, "ordinal", "size(faults)", "faulty_items"
    )
    assert error_counts == [(0, 2, 3), (1, 2, 3), (2, 1, 3)]


def test_page_validation_partition_count_scales_with_input_size(spark):
    pages_df = single_page_df(spark)
    for gigabytes, num_partitions in ((10, 320), (100, 3200)):
        plan = get_executed_plan(feeds.check_pages(pages_df, gigabytes * 2**30))
        assert (
            plan.count("Exchange") == 1
            and f", {num_partitions}), REPARTITION_BY_NUM" in plan
        )


@pytest.mark.parametrize("job", [crawl.crawl_states, crawl.crawl_counters])
def test_crawls_pass_total_body_size_to_validation(
    spark, awkward_dir, tables, monkeypatch, job
):
    original_check = feeds.check_pages
    test_thread_id = get_ident()

    def intercept_check(pages_df, *size_args):
        if get_ident() == test_thread_id:
            raise InterruptedError(*size_args)
        return original_check(pages_df, *size_args)

    monkeypatch.setattr(feeds, "check_pages", intercept_check)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, awkward_dir)
    bodies = (response["body"] or "" for response in tables["feed_responses"])
    assert exc_info.value.args == (sum(len(body.encode()) for body in bodies),)
