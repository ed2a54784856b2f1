"""Tests that keyed operations read only the relevant shards and row groups of a store.

To verify file pruning, tests corrupt the files that should be skipped, so that reading one fails.
"""

import json
import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skuloom import Store
from skuloom.layout import DELTAS, MATCHES, PRODUCTS, REVIEWS, RUNS, SNAPSHOTS, STAGED
from skuloom.matching.offers import (
    LISTING_COLUMNS,
    OFFER_INDEX,
    IndexedOffers,
    build_postings,
    find_listings_sharing_terms,
)
from skuloom.operators.changes import assign_commits
from skuloom.plans import views
from skuloom.plans.commit import (
    read_live_offers,
    replay_staged,
    seed_history,
    seed_products,
    read_pending_rows,
)
from skuloom.plans.imports import RECEIPTS, import_packets, read_item_routes
from skuloom.plans.ingest import ingest, stage_batches
from skuloom.plans.lookups import look_up_products
from skuloom.plans.reviews import answer_reviews, read_queued_reviews, seed_reviews
from skuloom.scratch import materialize
from skuloom.segments import collect_lookup_keys, shard_expr
from skuloom.streaming.pages import PAGE_RESPONSES, PAGE_ROWS, follow_responses
from skuloom.streaming.runner import backfill
from skuloom.streaming.versions import LAST_VERSIONS, with_adjacent_versions
from tests.model.ingest import Ledger
from tests.model.items import pick, build_product
from tests.model.matching import DECISION_COLUMNS
from tests.support import (
    assert_same_rows,
    day,
    frame,
    item,
    landed,
    make_landed_batch,
    get_executed_plan,
    collect_rows,
    collect_scan_metrics,
    get_ancestor_operators,
    make_stored_rows,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.side_by_side


def corrupt_other_shards(store, table, column, values):
    """Corrupt shards containing none of ``values`` and return the fraction of files corrupted."""
    files = list(Path(store.location, table.name).rglob("*.parquet"))
    values_by_file = {
        file: pq.ParquetFile(file).read()[column].to_pylist() for file in files
    }
    required_shards = {
        file.parent.name for file in files if set(values_by_file[file]) & set(values)
    }
    unrelated_files = [
        file for file in files if file.parent.name not in required_shards
    ]
    for file in unrelated_files:
        file.write_text("corrupted on purpose")
    return len(unrelated_files) / len(files)


def test_small_commit_prunes_most_product_files(spark, store):
    items = [item(str(number)) for number in range(20)]
    ingest(
        store,
        *landed(
            spark,
            *(make_landed_batch(x, x, day(0), {0: items}) for x in "abcdefghijkl"),
        ),
    )
    assert corrupt_other_shards(store, PRODUCTS, "supplier", ["a"]) > 0.6
    ingest(store, *landed(spark, make_landed_batch("2", "a", day(1), {0: items[1:]})))
    kind_counts_df = (
        store.read(DELTAS).filter("run.batch_id = '2'").groupBy("kind").count()
    )
    assert dict(kind_counts_df.collect()) == {"unchanged": 19, "missing": 1}


def test_batch_replay_does_not_shuffle_stored_products(spark, store):
    batches = [
        make_landed_batch(str(n), "a", day(n), {0: [item("x"), item(str(n))]})
        for n in range(4)
    ]
    for batch in batches[:3]:
        ingest(store, *landed(spark, batch), matcher=None)
    with store.transaction() as txn:
        stage_batches(txn, *landed(spark, batches[3]))
    assigned_runs_df = materialize(
        assign_commits(store.read(RUNS).drop("applied_in"), "status = 'ready'")
    )
    replayed_df = replay_staged(store, assigned_runs_df, store.read(PRODUCTS))
    operators = get_ancestor_operators(replayed_df, "Bucketed: true")
    assert len(store.segments(PRODUCTS)) == 3 and "Window" in operators
    assert "Bucketed: false" not in get_executed_plan(replayed_df) and not re.search(
        "Exchange", " ".join(operators)
    )


def test_micro_batch_does_not_shuffle_stored_versions(spark, store):
    versions_df = spark.range(5000).selectExpr(
        "string(id % 50) supplier",
        "string(id) external_id",
        "id snapshot_id",
        "'' fingerprint",
    )
    for df in (versions_df, versions_df.filter("snapshot_id < 500")):
        with store.transaction() as txn:
            txn.upsert(LAST_VERSIONS, df)
    incoming_df = versions_df.filter("snapshot_id = 7").replace(7, 9000, "snapshot_id")
    state_df = store.read_near(LAST_VERSIONS, incoming_df)
    adjacent_df = with_adjacent_versions(store, incoming_df, state_df)
    operators = get_ancestor_operators(adjacent_df, "Bucketed: true")
    assert "Window" in operators and not re.search("Exchange", " ".join(operators))
    assert collect_sorted_tuples(adjacent_df, "snapshot_id", "before.snapshot_id") == [
        (9000, 7)
    ]


def test_product_history_lookup_prunes_row_groups(spark, store):
    history_df = spark.range(800_000).selectExpr(
        "id AS snapshot_id",
        "string(id DIV 200000) AS batch_id",
        "string(id % 200000 DIV 5000) AS supplier",
        "string(id % 200000) AS external_id",
        """concat('{"name": "', id, '"}') AS payload""",
        "timestamp_seconds(id) AS created_at",
    )
    seed_history(store, history_df)
    ingest(
        store,
        *landed(spark, make_landed_batch("new", "9", day(0), {0: [item("45678")]})),
        None,
    )
    files = list(Path(store.location, SNAPSHOTS.name).rglob("*.parquet"))
    assert sum(pq.read_metadata(file).num_row_groups for file in files) > 80

    def get_lookup_metrics(external_id):
        key_df = spark.createDataFrame(
            [("9", external_id)], ["supplier", "external_id"]
        )
        return collect_scan_metrics(store.read_near(SNAPSHOTS, key_df))

    hit_metrics = get_lookup_metrics("45678")
    miss_metrics = get_lookup_metrics("45678 and a half")
    assert (
        hit_metrics["numFiles"] == 2
        and hit_metrics["numOutputRows"] <= SNAPSHOTS.group_rows + 1
    )
    # This ID is within a row group's min/max range, so only the Bloom filter can prune that group.
    assert miss_metrics["numOutputRows"] == 0
    versions = [(1, "0"), (2, "1"), (3, "2"), (4, "3"), (5, "new")]
    assert (
        collect_sorted_tuples(
            views.read_product_history(store, "9", "45678"), "version_no", "batch_id"
        )
        == versions
    )
    assert collect_sorted_tuples(
        views.read_product_changes(store, "9", "45678"), "kind"
    ) == [("created",)]
    result_df = look_up_products(
        store, spark.createDataFrame([("9:45678",), ("9",)], ["source_key"])
    )
    assert collect_sorted_tuples(result_df, "version_no", "batch_id") == [
        (0, None),
        *versions,
    ]
    bulk_keys_df = spark.range(950).selectExpr(
        "concat(id % 40, ':', id % 40 * 5000 + id) AS source_key"
    )
    assert (
        look_up_products(store, bulk_keys_df).filter("version_no > 0").count()
        == 4 * 950
    )


def test_commit_does_not_read_or_rewrite_pending_rows_of_other_runs(spark, store):
    failed_batches = [
        make_landed_batch(x, x, day(0), {0: [item(f"{x}-1")]}, "failed")
        for x in "abcdef"
    ]
    ingest(store, *landed(spark, *failed_batches), matcher=None)
    segments = store.segments(STAGED)
    ingest(
        store, *landed(spark, make_landed_batch("b2", "b", day(1), {})), matcher=None
    )
    assert collect_sorted_tuples(read_pending_rows(store), "supplier") == [
        (name,) for name in "acdef"
    ]
    assert corrupt_other_shards(store, STAGED, "supplier", ["a"]) >= 0.8
    ingest(
        store,
        *landed(spark, make_landed_batch("a2", "a", day(1), {1: [item("a-2")]})),
        matcher=None,
    )
    assert collect_sorted_tuples(store.read(PRODUCTS), "external_id") == [
        ("a-1",),
        ("a-2",),
        ("b-1",),
    ]
    assert store.segments(STAGED) == segments


def test_matching_one_supplier_reads_only_relevant_index_shards(spark, store, catalog):
    similar_product = {
        "sku": "",
        "manufacturer_sku": "",
        "brand": "",
        "name": "Quince jellies",
    }
    stored_rows = make_stored_rows(
        [*catalog, similar_product | {"supplier": "s0", "external_id": "jellies"}]
    )
    seed_products(store, frame(spark, "stored_products", stored_rows))
    product_with_sku = next(
        product for product in catalog if product["sku"] and not product["brand"]
    )
    items = [item("1", sku=product_with_sku["sku"], name="", brand="")]
    items += [item("2", sku="", name="Quince jelly", brand="")]
    products = [build_product("new", raw_item) for raw_item in items]
    # Matching needs the index keys of the supplier's products and of the one similar name.
    postings_df = build_postings(
        frame(
            spark,
            ", ".join(f"{x} STRING" for x in LISTING_COLUMNS),
            [*products, similar_product],
        )
    )
    shards_df = postings_df.selectExpr(shard_expr(OFFER_INDEX, OFFER_INDEX.shards))
    required_shards = {f"_shard={shard}" for (shard,) in shards_df.collect()}
    files = Path(store.location, OFFER_INDEX.name).rglob("*.parquet")
    unrelated_files = [
        file for file in files if file.parent.name not in required_shards
    ]
    for file in unrelated_files:
        file.write_text("corrupted on purpose")
    assert len(required_shards) <= 4 and len(unrelated_files) >= 12
    # The new supplier has no stored products, and other suppliers' products must not be read.
    shard = (
        postings_df.filter("supplier = 'new'")
        .selectExpr(shard_expr(PRODUCTS, PRODUCTS.shards))
        .first()[0]
    )
    for file in Path(store.location, PRODUCTS.name).glob(
        f"*/_shard=[!{shard}]/*.parquet"
    ):
        file.write_text("corrupted on purpose")

    batch = make_landed_batch("1", "new", day(0), {0: items})
    ingest(store, *landed(spark, batch))
    expected = Ledger(stored_rows).decide(products)
    assert all(outcome["candidate_count"] for outcome in expected)
    actual = collect_rows(store.read(MATCHES).select(*DECISION_COLUMNS))
    assert_same_rows(actual, [pick(outcome, *DECISION_COLUMNS) for outcome in expected])


def test_scattered_term_lookup_prunes_row_groups(spark, store):
    table = replace(
        OFFER_INDEX, columns=("term BIGINT",), netted_by=None, group_rows=100
    )
    with store.transaction() as txn:
        txn.append(table, spark.range(200_000).selectExpr("xxhash64(id) AS term"))

    def look_up_terms(count):
        terms_df = spark.range(count).selectExpr("xxhash64(id) AS term")
        return store.read_near(table, terms_df)

    assert (
        collect_scan_metrics(look_up_terms(100))["numOutputRows"]
        <= 100 * table.group_rows
    )
    assert look_up_terms(2_500).count() == 2_500


def test_multi_scan_term_lookup_opens_each_file_about_once(spark, store):
    table = replace(
        OFFER_INDEX, columns=("term BIGINT",), netted_by=None, group_rows=100
    )
    with store.transaction() as txn:
        txn.append(table, spark.range(20_000).selectExpr("xxhash64(id) AS term"))
    terms_df = spark.range(2_100).selectExpr("xxhash64(id) AS term")
    result_df = store.read_log_at(table, terms_df)
    assert collect_scan_metrics(result_df)[
        "numFiles"
    ] <= table.shards + 2 and "Join" not in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df, "term") == collect_sorted_tuples(
        terms_df, "term"
    )


def test_large_term_lookup_uses_broadcast_join_without_shuffling_index(
    strained, tmp_path
):
    store = Store(strained, str(tmp_path / "store"))
    blank_exprs = (
        f"'' AS {name}" for name in ("supplier", "manufacturer_sku", "brand", "name")
    )
    key_exprs = ("string(id) AS external_id", "concat('K', id DIV 2) AS sku")
    listings_df = strained.range(30_000).selectExpr(
        "id", *key_exprs, *blank_exprs, "1 listed_in", "1 change"
    )
    with store.transaction() as txn:
        txn.append(OFFER_INDEX, build_postings(listings_df))
    probes_df = listings_df.filter("id % 4 = 0")
    postings_df = store.read_log_at(OFFER_INDEX, build_postings(probes_df))
    assert "BroadcastHashJoin" in get_executed_plan(
        postings_df
    ) and "hashpartitioning" not in get_executed_plan(postings_df)
    matched_ids = collect_sorted_tuples(
        find_listings_sharing_terms(store, probes_df), "int(external_id)"
    )
    assert sorted(matched_ids) == [
        (number,) for number in range(30_000) if number % 4 < 2
    ]
    assert find_listings_sharing_terms(store, probes_df.limit(0)).isEmpty()


def test_index_tracks_commits_and_decisions_match_reference_model(
    spark, store, catalog
):
    stored_rows = make_stored_rows(catalog)
    ledger, expected = Ledger(stored_rows), []
    seed_products(store, frame(spark, "stored_products", stored_rows))
    # Each batch keeps some products, drops some, and updates some with other products' attributes.
    for batch_index, supplier in enumerate(["s0", "s1", "s0"]):
        supplier_listings = [
            listing for listing in catalog if listing["supplier"] == supplier
        ][batch_index:30]
        items = [
            item(
                **(catalog[7 * i + batch_index] if i % 2 else listing)
                | pick(listing, "external_id")
            )
            for i, listing in enumerate(supplier_listings)
        ]
        products = [build_product(supplier, raw_item) for raw_item in items]
        for product, outcome in zip(products, ledger.decide(products)):
            expected.append(
                pick(product, "external_id") | {"batch_id": str(batch_index)} | outcome
            )
        ledger.commit(batch_index, supplier, products)
        ingest(
            store,
            *landed(
                spark,
                make_landed_batch(
                    str(batch_index), supplier, day(batch_index), {0: items}
                ),
            ),
        )

    compared_columns = ("external_id", *DECISION_COLUMNS)
    actual = collect_rows(store.read(MATCHES).select("run.batch_id", *compared_columns))
    assert_same_rows(
        actual, [pick(outcome, "batch_id", *compared_columns) for outcome in expected]
    )
    expected_reviews = [
        pick(x, "candidates") for x in expected if x["decision"] == "MANUAL_REVIEW"
    ]
    assert_same_rows(
        collect_rows(read_queued_reviews(store).select("candidates")), expected_reviews
    )
    index_rows = collect_sorted_tuples(
        store.read(OFFER_INDEX), "term", *LISTING_COLUMNS, "listed_in", "change"
    )
    assert index_rows == collect_sorted_tuples(
        build_postings(read_live_offers(store)),
        "term",
        *LISTING_COLUMNS,
        "listed_in",
        "1",
    )


def test_repeated_name_is_compared_only_with_new_offers_of_same_brand(
    spark, store, catalog
):
    seed_products(store, frame(spark, "stored_products", make_stored_rows(catalog)))
    probe = item("1", sku="", brand="", name="Quince jelly")
    offer = probe | {"name": "Quince jellies"}

    def ingest_items(*batch_specs):
        batches = (
            make_landed_batch(str(i), supplier, day(i), {0: items})
            for i, supplier, items in batch_specs
        )
        ingest(store, *landed(spark, *batches))

    # The offer is missing when the name is first matched, then reappears unchanged.
    ingest_items((0, "b", [offer]), (1, "b", []))
    ingest_items((2, "a", [probe]))
    first_probe_version = store.version
    ingest_items((3, "b", [offer]))
    ingest_items((4, "a", [probe]))
    matches_df = store.read(MATCHES).filter("supplier = 'a'")
    assert collect_sorted_tuples(matches_df, "run.batch_id", "candidate_count") == [
        ("2", 0),
        ("4", 1),
    ]
    new_offers_df = IndexedOffers(store, 1).of_brands(
        spark.sql("SELECT '' brand, 'x' name"), first_probe_version
    )
    assert collect_sorted_tuples(new_offers_df, "name") == [("Quince jellies",)]


def test_price_change_adds_no_index_rows(spark, store):
    for number, price in enumerate(("1", "2")):
        batch = make_landed_batch(
            price, "ferro", day(number), {0: [item("a", price=price)]}
        )
        ingest(store, *landed(spark, batch))
    assert json.loads(store.read(PRODUCTS).first().payload)["price"] == "2"
    assert [segment.rows for segment in store.segments(OFFER_INDEX)] == [3]


def test_packet_deduplication_reads_only_relevant_receipt_shards(spark, store):
    receipts = [
        {"batch_id": f"b{number}", "status": "accepted"} for number in range(200)
    ]
    with store.transaction() as txn:
        txn.append(
            RECEIPTS, frame(spark, RECEIPTS.schema, receipts), expected_rows=2_000_000
        )
    with store.transaction() as txn:
        rejected_df = frame(
            spark, RECEIPTS.schema, [{"batch_id": "it's new", "status": "invalid"}]
        )
        txn.append(RECEIPTS, rejected_df, expected_rows=2_000_000)
    batch_ids = ["b7", "it's new"]
    assert corrupt_other_shards(store, RECEIPTS, "batch_id", batch_ids) > 0.8
    bodies = (
        json.dumps({"batch_id": batch_id, "items": [item("x")]})
        for batch_id in batch_ids
    )
    packets = [
        {"packet_id": i, "received_at": day(0), "body": body}
        for i, body in enumerate(bodies)
    ]
    with store.transaction() as txn:
        import_packets(txn, frame(spark, "import_packets", packets))
    assert collect_sorted_tuples(read_item_routes(store), "batch_id") == [("it's new",)]


def test_response_is_compared_only_with_prior_attempts_of_same_request(spark, store):
    prior_responses = [
        {"request_id": number, "page": 0, "response_id": 5} for number in range(200)
    ]
    with store.transaction() as txn:
        prior_responses_df = frame(spark, PAGE_RESPONSES.schema, prior_responses)
        txn.upsert(PAGE_RESPONSES, prior_responses_df, expected_rows=2_000_000)
    assert corrupt_other_shards(store, PAGE_RESPONSES, "request_id", [7]) > 0.9
    request = {
        "request_id": 7,
        "supplier": "ferro",
        "source_kind": "rest",
        "start_page": 0,
    }
    body = json.dumps({"items": [item("x")], "next_page": None})
    attempt = {"request_id": 7, "status_code": 200, "body": body, "fetched_at": day(0)}
    stale = attempt | {"page": 0, "response_id": 4}
    fresh = attempt | {"page": 1, "response_id": 6}
    process_responses = partial(
        follow_responses, store, requests=frame(spark, "crawl_requests", [request])
    )
    backfill(
        store,
        "pages",
        frame(spark, "feed_responses", [stale, fresh]),
        process_responses,
        deliveries=1,
    )
    assert collect_sorted_tuples(store.read(PAGE_ROWS), "page", "response_id") == [
        (1, 6)
    ]


def make_pending_reviews(spark, start, end):
    ids_df = spark.range(start, end, numPartitions=1)
    return ids_df.selectExpr(
        "id AS review_id", "'a:1' AS source_key", "'pending' AS decision"
    )


def test_commit_assigns_review_ids_without_reading_queue(spark, store):
    seed_reviews(store, make_pending_reviews(spark, -9, -3))
    for file in Path(store.location, REVIEWS.name).rglob("*.parquet"):
        file.write_text("corrupted on purpose")
    store = Store(spark, store.location)
    same_sku_batches = (
        make_landed_batch(x, x, day(i), {0: [item("1")]}) for i, x in enumerate("abcd")
    )
    ingest(store, *landed(spark, *same_sku_batches))
    queued_df = spark.read.parquet(
        f"{store.location}/{store.segments(REVIEWS)[-1].path}"
    )
    assert dict(collect_sorted_tuples(queued_df, "source_key", "review_id")) == {
        "c:1": -3,
        "d:1": -2,
    }
    assert store.next_serial(REVIEWS) == -1 and "last_serial" not in store.counters()


def test_resolving_review_reads_only_its_row_group(spark, store):
    seed_reviews(store, make_pending_reviews(spark, 0, 50_000))
    (file,) = Path(store.location, REVIEWS.name).rglob("*.parquet")
    with file.open("r+b") as handle:
        handle.seek(pq.read_metadata(file).row_group(3).column(0).data_page_offset)
        handle.write(b"corrupted on purpose")
    base_action = {"action_kind": "resolve", "resolution": "x", "submitted_at": day(0)}
    actions = [
        base_action | {"action_id": i, "review_id": x}
        for i, x in enumerate([7, None, 10**9])
    ]
    with store.transaction() as txn:
        answer_reviews(txn, frame(spark, "review_actions", actions))
    reviews_df = store.read_near(REVIEWS, make_pending_reviews(spark, 7, 9))
    assert collect_sorted_tuples(reviews_df, "review_id", "decision") == [
        (7, "resolved"),
        (8, "pending"),
    ]
    assert store.next_serial(REVIEWS) == 50_000


def test_oversized_key_is_found_without_collecting_it_to_driver(spark, store):
    ids_expr = "explode(array(repeat('x', 50000), 'short'))"
    df = spark.sql(
        f"SELECT 'a' supplier, {ids_expr} external_id, 1 snapshot_id, '' fingerprint"
    )
    with store.transaction() as txn:
        txn.upsert(LAST_VERSIONS, df)
    assert collect_lookup_keys(df, ["supplier", "external_id"]).columns == ["supplier"]
    assert collect_lookup_keys(df, ["external_id"]) is None
    assert store.read_near(LAST_VERSIONS, df).count() == 2


def test_term_lookup_spanning_most_row_groups_uses_single_scan(spark, store):
    table = replace(OFFER_INDEX, columns=("term BIGINT",), netted_by=None)
    with store.transaction() as txn:
        txn.append(table, spark.range(20_000).selectExpr("xxhash64(id) AS term"))
    terms_df = spark.range(3_000).selectExpr("xxhash64(id) AS term")
    result_df = store.read_log_at(table, terms_df)
    assert get_executed_plan(result_df).count(
        "FileScan"
    ) == 1 and "INSET" in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df, "term") == collect_sorted_tuples(
        terms_df, "term"
    )


def test_bulk_key_lookup_filters_history_before_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, str(tmp_path / "store"))
    history_df = session.range(12_000).selectExpr(
        "id AS snapshot_id",
        "'old' AS batch_id",
        "'a' AS supplier",
        "string(id) AS external_id",
        "string(id) AS payload",
        "timestamp_seconds(id) AS created_at",
    )
    seed_history(store, history_df)
    keys_df = session.range(0, 12_000, 2).selectExpr("concat('a:', id) AS source_key")
    result_df = look_up_products(store, keys_df)
    assert "BroadcastHashJoin [xxhash64(supplier" in get_executed_plan(result_df)
    assert sorted(collect_sorted_tuples(result_df, "int(payload)")) == [
        (number,) for number in range(0, 12_000, 2)
    ]
