"""Extract product cards from shop pages. Runs in Python workers, as Spark has no HTML parser."""

from __future__ import annotations

import json
from html.parser import HTMLParser

from pyspark.sql.types import StringType

from skuloom.functions.workers import make_arrow_udf, register_module_by_value

register_module_by_value(__name__)

_FIELD_PREFIX = "data-"


class _ProductCardParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.cards: list[dict[str, str]] = []
        self.links_on = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        card = {
            name[len(_FIELD_PREFIX) :]: value or ""
            for name, value in attrs
            if name.startswith(_FIELD_PREFIX)
        }
        if "product" in card:
            self.cards.append(card)
        self.links_on |= tag == "a" and dict(attrs).get("rel") == "next"

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip an unknown ``<![...`` section as browsers do; the base class raises an error."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def cards_as_envelope(html: str, page: int) -> str | None:
    """Convert a shop page to a paginated JSON body, or return None if it has no product cards."""
    parser = _ProductCardParser()
    parser.feed(html)
    parser.close()
    if not parser.cards:
        return None
    # Use the string "0", because a numeric 0 would mean there is no next page.
    next_page = (page + 1 or "0") if parser.links_on else None
    return json.dumps({"items": parser.cards, "next_page": next_page})


html_envelope_udf = make_arrow_udf(cards_as_envelope, StringType())
