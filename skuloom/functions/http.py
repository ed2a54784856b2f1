"""SQL expressions for the URLs, status codes and headers of landed HTTP responses."""

from __future__ import annotations

from dataclasses import dataclass

from skuloom.functions.sql import let, literal, literals

NOT_MODIFIED = 304
TOO_MANY_REQUESTS = 429

_AUTHORITY_PATTERN = literal(r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)")
_BALANCED_BRACKETS_PATTERN = literal(r"\A(?:[^\[\]]++|\[[^\[\]]*+\])*+\z")
_HOST_PATTERN = literal(r"(?s)\A(?:.*@)?+(?:\[([^\]]*)\](?::.*)?|([^:]*).*)\z")


@dataclass(frozen=True)
class Allowlist:
    """Hosts that may be crawled. Defaults to localhost and private test domains."""

    hosts: tuple[str, ...] = ("localhost", "127.0.0.1", "::1")
    suffixes: tuple[str, ...] = (".local", ".test")

    def allows(self, host_name: str) -> str:
        conditions = [
            f"endswith({host_name}, {literal(suffix)})" for suffix in self.suffixes
        ]
        if self.hosts:
            conditions.append(f"{host_name} IN ({literals(self.hosts)})")
        return f"({' OR '.join(conditions) or 'false'})"


LOCAL_HOSTS = Allowlist()


def host(url: str) -> str:
    """Extract a URL's lowercase host without user info, port or brackets; '' if it has none."""
    authority = f"regexp_extract({url}, {_AUTHORITY_PATTERN}, 1)"
    host_name = f"lower(regexp_replace(_authority, {_HOST_PATTERN}, '$1$2'))"
    return let(
        "_authority",
        authority,
        f"IF(_authority RLIKE {_BALANCED_BRACKETS_PATTERN}, {host_name}, '')",
    )


def is_success_status(status_code: str) -> str:
    """Check for a 2xx status. A null status indicates a timeout and evaluates to false."""
    return f"coalesce({status_code} BETWEEN 200 AND 299, false)"


def header(headers: str, name: str) -> str:
    """Return a header's comma-separated values, or null if absent. ``name`` must be lowercase."""
    predicate = f"lower(_header.header_name) = {literal(name)} AND _header.header_value IS NOT NULL"
    values = f"transform(filter({headers}, _header -> {predicate}), _header -> _header.header_value)"
    return let(
        "_values", values, "IF(size(_values) > 0, array_join(_values, ', '), NULL)"
    )
