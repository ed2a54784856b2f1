"""Small tables of edge cases and collisions. All data, including malformed text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from html import escape
from itertools import count

from tests.model.items import JsonNumber, dump, build_product, to_text

LONG_NAME = (
    "modular gasket kit with brass fittings for outdoor sump pumps and hose clamps, "
    * 3
)
SUPPLIERS = ["acme", "Acme", "bolt & co", "ёлка", "zeta", "\U0001f527"]

# Keep cardinality low so that products often share field values.
VALUES = {
    "external_id": [
        "1",
        JsonNumber("2"),
        "2",
        " 3",
        "3",
        "x:y",
        "",
        None,
        "é",
        "￮",
        "\U0001f600",
    ]
    + [f"p{number}" for number in range(7)],
    "sku": [
        "",
        None,
        JsonNumber("0"),
        "0",
        "N/A",
        "na",
        "ab-1",
        "ＡＢ１",
        "арт",
        "ß5",
        "SS 5",
    ]
    + [JsonNumber("77"), *(f"k{number}" for number in range(30))],
    "manufacturer_sku": [
        "",
        None,
        False,
        "m-1",
        "M1",
        "m2",
        "№3",
        "no3",
        "m4",
        "m5",
        "m6",
    ],
    "name": [
        *(
            "",
            None,
            False,
            JsonNumber("0.0"),
            "0",
            "false",
            "tide",
            "diet",
            "tide x",
            "diet x",
        ),
        *("Straße  Bolt", "STRASSE BOLT", "strasse bolts", "ﬁne\x1fwire​", "fine wire"),
        *(
            "hex bolt m8",
            "hex bolt m9",
            "hex bolt m7",
            "Hex Bolt M10",
            "bolt hex m8",
            "ΟΔΟΣ οδος",
        ),
        *('say "a,", "name": \\u00E9 \\', "tab\tdel\x7f\x01/", "\U0001f525 sale ½"),
        *(
            LONG_NAME,
            LONG_NAME + "x",
            "y" + LONG_NAME[5:],
            LONG_NAME[:190],
            LONG_NAME.replace("brass", "steel"),
        ),
    ],
    "brand": ["", "", None, "Acme", " ACME ", "weiß", "Other"],
    "price": [
        *(
            "10,50",
            "10.5",
            JsonNumber("10.50"),
            JsonNumber("1e3"),
            "1 234,50",
            "+5",
            "5.",
            ".5",
            "007",
            "",
        ),
        *(
            None,
            "-0",
            "-0,00",
            "0.00",
            "0e99",
            "1e-12",
            "0.0000001",
            " 7\t",
            "1.0000000005",
        ),
        *("9" * 29, "-2", JsonNumber("-0"), "12E+2", "0.0000000004"),
    ],
    "currency": ["rur", "руб", "$", "€", " eur", "", None, "xyz", "＄"],
    "stock": [
        "3",
        "3",
        JsonNumber("0"),
        "0,0",
        "-0",
        "",
        None,
        "-2",
        "1e2",
        "2.50",
        "0.0000000001",
    ],
    "unit": ["PCS", "pcs", " Box ", "", None, "ΟΔΟΣ", "İ"],
    "url": ["", None, " https://shop.test/ü "],
    "source_updated_at": [
        "",
        None,
        JsonNumber("1700000000"),
        JsonNumber("1.50"),
        "today",
    ],
}
BAD_AMOUNTS = [
    *(" ", "NaN", "1_000", "1,234.56", "1 000", "1e29", "١٢", "1e", "--1", "null"),
    *(True, False, [JsonNumber("1.0"), "a:"], {"v": None}),
]
BAD_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"sku": 1}]',
        '{"sku": "cut',
        '{"a": 1} x',
    ),
    *(
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        "{1: 2}",
    ),
    *(
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "b \\1}',
        '{"a": "tab\there"}',
        '{"name": "a\\qb"}',
        "{}",
    ),
]
URLS = [
    *(
        "http://localhost/a",
        "HTTPS://Feed.Shop.LOCAL:8443/?x=1",
        "//shop.test",
        "http://[::1]:9/",
    ),
    *(
        "http://a@b@127.0.0.1#f",
        "http://shop.test",
        "http://localhost@far.invalid/",
        "shop.test/a",
    ),
    *(
        "http://[::1/feed",
        "https://shop.test.example/",
        "https://far.example/?via=a.test",
        "",
        None,
    ),
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = count(5_000_000_000, 3)
        self.items = {}

    def one(self, *options):
        return self.random.choice(options)

    def chance(self, probability):
        return self.random.random() < probability

    def moment(self, month=3):
        offset = timedelta(
            days=self.random.randrange(0, 30, 3), microseconds=self.one(0, 0, 1)
        )
        return datetime(2025, month, 1, tzinfo=UTC) + offset

    def with_copies(self, rows):
        rows = rows + [row for row in rows if self.chance(0.1)]
        return self.random.sample(rows, len(rows))

    def item(self, supplier, external_id):
        """Get or create the item for this supplier and ID, sometimes changing one field."""
        random_item = {key: self.one(*values) for key, values in VALUES.items()}
        item = self.items.setdefault((supplier, to_text(external_id)), random_item)
        if self.chance(0.4):
            key = self.one(*VALUES)
            item[key] = random_item[key]
        return item | {"external_id": external_id}

    def page(self, supplier, faulty):
        ids = {
            to_text(raw_id): raw_id
            for raw_id in self.random.sample(VALUES["external_id"], 6)
        }
        items = [self.item(supplier, raw_id) for raw_id in ids.values()]
        for item in items:
            if self.chance(0.1):
                item[self.one("Price", "", ":sku", "_end", "é")] = self.one(
                    {"price": "x"}, [], True
                )
            if self.chance(0.05):
                del item[self.one("url", "brand")]
        if self.chance(faulty):
            invalid_item = self.one(
                items[0] | {self.one("price", "stock"): self.one(*BAD_AMOUNTS)},
                {key: value for key, value in items[0].items() if self.chance(0.6)},
                items[0]
                | {"external_id": to_text(items[1]["external_id"]), "price": "?"},
                self.one(None, "text", JsonNumber("5"), []),
            )
            items[0] = invalid_item
        return items

    def batches_and_rows(self):
        batches, rows = [], []
        for supplier in [*SUPPLIERS[1:], "newcomer"] * 6:
            status = self.one(*["fetched"] * 5, "failed", "running", "committed")
            batch = {
                "batch_id": f"{self.one('b', 'B', 'é')}{next(self.ids)}",
                "supplier": supplier,
            }
            if self.chance(0.95):
                batches.append(batch | {"status": status, "created_at": self.moment()})
            for page in self.random.sample(
                [-1, 0, 2, 10, 2**40], self.one(0, 1, 2, 3, 3)
            ):
                raw_items = [dump(item) for item in self.page(supplier, faulty=0.1)]
                if self.chance(0.2):
                    raw_items[-1] = (
                        ' {"name": 5, "sk\\u0075": {}, ' + raw_items[-1][1:] + "\n"
                    )
                rows += self.landed(batch, page, raw_items)
        invalid_batch = {"batch_id": "junk", "supplier": "acme"}
        batches.append(
            invalid_batch | {"status": "fetched", "created_at": self.moment()}
        )
        valid_item = self.item("acme", "1")
        rows += self.landed(invalid_batch, 1, BAD_TEXTS)
        rows += self.landed(
            invalid_batch,
            2,
            [
                dump(valid_item | {"price": amount, "stock": amount})
                for amount in BAD_AMOUNTS
            ],
        )
        variants = [
            valid_item | {key: value}
            for key, values in VALUES.items()
            for value in values
        ]
        return batches, self.with_copies(
            rows + self.landed(invalid_batch, 3, map(dump, variants))
        )

    def landed(self, batch, page, raw_items):
        metadata = batch | {
            "page": page,
            "fetched_at": self.moment() - timedelta(microseconds=1),
        }
        return [
            metadata | {"ordinal": ordinal, "item": text}
            for ordinal, text in enumerate(raw_items)
        ]

    def history(self):
        batches, snapshots, products = [], [], {}
        for supplier in SUPPLIERS * 6:
            batch = {"batch_id": f"h{next(self.ids)}", "supplier": supplier}
            batch["created_at"] = self.moment(self.one(1, 2))
            batches.append(batch | {"status": self.one(*["committed"] * 9, "failed")})
            for _ in range(self.one(0, 1, 2, 3, 3)):
                item_supplier = supplier if self.chance(0.95) else self.one(*SUPPLIERS)
                for item in self.page(item_supplier, faulty=0):
                    product = build_product(item_supplier, item)
                    row = {key: product[key] for key in ("supplier", "external_id")}
                    row["payload"] = json.dumps(product, sort_keys=True)
                    if self.chance(0.95):
                        snapshots.append(batch | row | {"snapshot_id": next(self.ids)})
                    if self.chance(0.9):
                        products[item_supplier, row["external_id"]] = row | {
                            "missing": self.chance(0.15)
                        }
        for supplier, brand in zip(SUPPLIERS, VALUES["brand"][1:], strict=True):
            placeholder_item = self.item(supplier, "filler") | {
                "sku": "n/a",
                "brand": brand,
            }
            payload = json.dumps(
                build_product(supplier, placeholder_item), sort_keys=True
            )
            key = {"supplier": supplier, "external_id": "filler"}
            products[supplier, "filler"] = key | {"payload": payload, "missing": False}
        return batches, snapshots, list(products.values())

    def reviews_and_actions(self, products):
        ids = [product["external_id"] for product in products] + ["unknown", "no_match"]
        source_keys = [
            f"{product['supplier']}:{product['external_id']}" for product in products
        ]
        reviews, actions = [], []
        for _ in range(150):
            candidates = self.random.choices(ids, k=self.one(0, 1, 2, 4))
            reviews.append(
                {
                    "review_id": next(self.ids),
                    "source_key": self.one(
                        *source_keys, *["acme", "", "nobody:1", ":"] * 3
                    ),
                    "decision": self.one("pending", "resolved", "resolved"),
                    "candidates": json.dumps(candidates),
                    "resolution": self.one(
                        None, "no_match", "?", self.one(*ids), *candidates
                    ),
                }
            )
        for _ in range(80):
            actions.append(
                {
                    "action_id": next(self.ids),
                    "action_kind": self.one("resolve", "resolve", "add"),
                    "review_id": self.one(
                        None, 1, *(review["review_id"] for review in reviews[:25])
                    ),
                    "resolution": self.one(None, "", " a ", "no_match"),
                    "source_key": self.one(None, "", "acme:1"),
                    "candidates": self.one(None, "[]", '[ "1" ]'),
                    "submitted_at": self.moment(),
                }
            )
        return reviews, self.with_copies(actions)

    def response(self, body, malformed_bodies):
        """Generate an HTTP response that usually succeeds and contains ``body``."""
        header_names = [
            "ETag",
            "etag",
            "LAST-MODIFIED",
            "Content-Type",
            "x-other",
            None,
        ]
        headers = [
            {
                "header_name": self.one(*header_names),
                "header_value": self.one("v1", "v1", "", None),
            }
            for _ in range(self.one(0, 2, 4))
        ]
        return {
            "response_id": next(self.ids),
            "status_code": (
                self.one(200, 299)
                if self.chance(0.9)
                else self.one(304, 304, 300, None)
            ),
            "headers": headers or self.one(None, []),
            "body": (
                body
                if self.chance(0.9)
                else self.one(body[:-3], *malformed_bodies, *BAD_TEXTS[:3])
            ),
        }

    def shop_page(self, items, has_next_page):
        def render_product(item):
            fields = item if isinstance(item, dict) else {}
            values = {
                key: "" if value is None else to_text(value)
                for key, value in fields.items()
            }
            attributes = " ".join(
                f"DATA-{key}={quote}{escape(value)}{quote}" if value else f"data-{key}"
                for key, value in values.items()
                for quote in self.one('"', "'")
            )
            return f'<LI data-unit=old {self.one("data-product", "Data-Product=1")} {attributes}></LI>'

        ignored_markup = (
            "<!-- <p data-product> --><script>'<p data-product>'</script><![odd]>"
        )
        ignored_markup += '<a rel="next nofollow"><link rel=next><i data-product-x>'
        return (
            ignored_markup
            + "".join(map(render_product, items))
            + "<A REL=next>" * has_next_page
            + "</html>"
        )

    def feed_body(self, kind, supplier, next_page):
        items = self.page(supplier, faulty=0.08)
        if kind == "html":
            return self.shop_page(items, next_page is not None)
        if kind == "dynamic":
            return dump([] if next_page is None else items)
        if self.chance(0.3):
            repeated_items = self.one(
                '[{"a":1.0,"b":"é"}]',
                '[{"b":"\\u00e9", "a":1}]',
                '[{"a":"1"}]',
                *["[]"] * 6,
            )
            return f'{{"items": {repeated_items}, "next_page": {json.dumps(next_page and str(next_page))}}}'
        link = self.one(
            None,
            False,
            "",
            JsonNumber("0"),
            None,
            "more",
            True,
            JsonNumber("1.5"),
            "0",
            "-1",
        )
        if next_page is not None:
            link = self.one(str(next_page), JsonNumber(next_page))
        return dump({"items": items, "next_page": link})

    def crawls(self):
        requests, responses = [], []
        for kind in ["rest", "internal", "html", "dynamic"] * 16:
            request = {
                "request_id": next(self.ids) * self.one(1, -1),
                "supplier": self.one(*SUPPLIERS[:3] * 6, "", None),
                "source_kind": kind,
                "url": self.one(*URLS[:6] * 2, *URLS),
                "batch_id": self.one(None, "", "again", f"c{next(self.ids)}"),
                "start_page": self.one(0, 0, 5),
                "requested_at": self.moment(),
            }
            requests += [request] * self.chance(0.97)
            page_count = self.one(1, 2, 3, 4)
            start_page = request["start_page"]
            pages = list(range(start_page, start_page + page_count))
            if kind in ("rest", "internal"):
                pages[1:] = self.random.sample([1, 2, 3, 9, 2**40], page_count - 1)
            last_link = self.one(*[None] * 10, pages[-1], 77)
            for page, next_page in zip(
                [*pages, 50], [*pages[1:], last_link, None], strict=True
            ):
                for _ in range(self.one(1, 1, 1, 2)):
                    body = self.feed_body(kind, request["supplier"], next_page)
                    response = self.response(
                        body, ['{"items": {}}', '{"items": "[]"}', body + "x"]
                    )
                    page_key = {"request_id": request["request_id"], "page": page}
                    responses.append(
                        response | page_key | {"fetched_at": self.moment()}
                    )
        return requests, self.with_copies(responses)

    def record(self, code):
        record = {
            "code": code,
            "product_name": self.one("  ", *VALUES["name"]),
            "brands": self.one(JsonNumber("0"), "0", *VALUES["brand"]),
            "last_modified_t": self.one(
                JsonNumber("9"), JsonNumber("10"), "10", "010", "-1", "soon", None
            ),
            "url": self.one(*VALUES["url"], False),
        }
        sampled_fields = {
            key: value for key, value in record.items() if self.chance(0.93)
        }
        return (
            sampled_fields
            if self.chance(0.95)
            else self.one(None, "text", [sampled_fields])
        )

    def catalogs(self):
        codes = [
            "01",
            " 01 ",
            "0",
            JsonNumber("0"),
            JsonNumber("12"),
            "1-2",
            None,
            "я",
            *"ABCDEFGHIJKL",
        ]
        sources = [
            dict.fromkeys(
                ("source_label", "product_type", "documentation_url", "license"),
                f"{slug}'s",
            )
            | {
                "source_slug": slug,
                "base_url": f"https://{order}.example",
                "run_order": order,
            }
            for slug, order in (
                ("pantry", 10),
                ("007", -1),
                ("a b/c", 2),
                ("silent", 3),
            )
        ]
        responses, lines = [], []
        for slug in ("pantry", "007", "a b/c", "unregistered"):
            for run_id in self.random.sample(range(-2, 10), 10):
                sampled_codes = self.random.sample(codes, self.one(0, 1, 6, 6, 9, 9))
                body = dump({"products": [self.record(code) for code in sampled_codes]})
                metadata = {
                    "run_id": run_id,
                    "source_slug": slug,
                    "retrieved_at": self.moment(),
                }
                response = self.response(
                    body, ['{"products": {}}', "{}", "[]", body + "}"]
                )
                responses.append(
                    response | metadata | {"request_url": "https://search.example"}
                )
            for file_format in ("jsonl", "csv") * 2:
                export = {
                    "export_id": next(self.ids),
                    "source_slug": slug,
                    "file_format": file_format,
                }
                raw_lines = self.export_lines(
                    file_format, self.random.choices(codes, k=25)
                )
                lines += [
                    export
                    | {
                        "line_no": line_no,
                        "line_text": text,
                        "exported_at": self.moment(),
                    }
                    for line_no, text in enumerate(raw_lines, 1)
                ]
        return sources, responses, self.with_copies(lines)

    def export_lines(self, file_format, codes):
        records = [self.record(code) for code in codes]
        if file_format == "jsonl":
            return [
                *map(dump, records),
                *BAD_TEXTS[1:],
                '{"code": "R",\r"product_name": "cr"}\r',
            ]
        header = "code,product_name,brands,quantity,last_modified_t,url"
        lines = [
            header,
            header,
            "",
            "Z,short",
            "Z,long,,,,,",
            'Z,cut,,,,"http://cu',
            'Z,"a"b,,,,',
        ]
        lines += ['#1,"""",\\,,,""', 'Y,"a\\"", b",,,1, ', ",,,,,"]
        for record in (entry for entry in records if isinstance(entry, dict)):
            fields = (to_text(record.get(key) or "") for key in header.split(","))
            quoted = (
                (
                    '"' + field.replace('"', '""') + '"'
                    if {*field} & {*'",'} or self.chance(0.2)
                    else field
                )
                for field in fields
            )
            lines.append(",".join(quoted))
        return lines

    def packets(self):
        flags = [True, True, False, "true", JsonNumber("1"), None]
        for _ in range(50):
            items = [
                (
                    item | {"ambiguous": self.one(*flags)}
                    if isinstance(item, dict)
                    else item
                )
                for item in self.page("erp", faulty=0.5)
            ]
            batch_id = self.one(*"abcdefghA", " a", "", None, JsonNumber("7"))
            body = dump(
                {
                    "batch_id": batch_id,
                    "items": self.one(items, items, items, [], {}, None),
                }
            )
            body = body if self.chance(0.85) else self.one(body[:-1], body + "]", None)
            yield {
                "packet_id": next(self.ids),
                "received_at": self.moment(),
                "body": body,
            }


def make_edge_case_tables(seed):
    generator = EdgeCaseGenerator(seed)
    historical_batches, snapshots, products = generator.history()
    batches, rows = generator.batches_and_rows()
    reviews, actions = generator.reviews_and_actions(products)
    requests, responses = generator.crawls()
    sources, catalog_responses, lines = generator.catalogs()
    return {
        "feed_rows": rows,
        "crawl_batches": historical_batches + batches,
        "stored_products": products,
        "stored_snapshots": generator.random.sample(snapshots, len(snapshots)),
        "stored_reviews": reviews,
        "review_actions": actions,
        "crawl_requests": requests,
        "feed_responses": responses,
        "catalog_sources": sources,
        "catalog_responses": catalog_responses,
        "catalog_export_lines": lines,
        "import_packets": list(generator.packets()),
    }
