"""URL column expressions: canonical keys, hosts, origins and robots paths.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the JVM. One key function is used on both sides of every join
(links, start URLs, captures), which is what makes spelling variants of a URL
meet.

The key of an http(s) URL is:

* scheme and host in lower case, ``:port`` only when the URL writes one;
* the path, ``/`` when empty;
* ``?`` and the non-empty ``&``-separated query pairs sorted by name, then by
  value, when there is at least one such pair;
* no fragment.

In path and query, spaces and non-ASCII characters are percent-encoded as
UTF-8 bytes and existing escapes are written with upper-case hex; no escape
is decoded (decoding would merge ``%2F`` with ``/``). The key is NULL when the
URL has no http/https scheme or host, or its authority cannot be parsed.

``resolve_url`` is the one Python helper here: RFC 3986 reference
resolution, which Spark lacks; it runs inside the HTML extraction task.
"""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# RFC 3986 appendix B: scheme, authority, path, query, fragment.
_URI = r"(?s)^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"
# Authority without userinfo: host (or bracketed IP literal) and optional port.
_HOSTPORT = r"(?s)^(\[[0-9A-Za-z:.]*\]|[^\[\]:]*)(:([^:]*))?$"
# Characters a host may not hold.
_BAD_HOST = r"[\s<>\"{}|\\^`%\[\]]"
# Tokens of a path or query: an escape, a run of characters to encode
# (space or non-ASCII), a run of other ASCII characters, or a stray '%'.
_TOKENS = r"(%[0-9A-Fa-f]{2}|[^\x00-\x1F\x21-\x7F]+|[\x00-\x1F\x21-\x24\x26-\x7F]+|%)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ref(name: str) -> str:
    """SQL reference to a column name, or a dotted struct field."""
    return ".".join(f"`{part}`" for part in name.split("."))


def encode_sql(x: str) -> str:
    """SQL: percent-encode spaces and non-ASCII text; upper-case existing escapes."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_join(transform("
        f"regexp_extract_all({x}, r'{_TOKENS}', 1), enc_t -> CASE "
        f"WHEN enc_t rlike r'^%[0-9A-Fa-f]{{2}}$' THEN upper(enc_t) "
        f"WHEN enc_t rlike r'^[^\x00-\x1F\x21-\x7F]' "
        f"THEN regexp_replace(hex(encode(enc_t, 'UTF-8')), '(..)', '%$1') "
        f"ELSE enc_t END), '') END"
    )


def encode_component(c: str) -> Column:
    """Percent-encode spaces and non-ASCII text; upper-case existing escapes."""
    return F.expr(encode_sql(_ref(c)))


def parts_sql(x: str) -> str:
    """SQL struct of the raw RFC 3986 parts of URL expression ``x``."""

    def g(i: int) -> str:
        return f"regexp_extract({x}, r'{_URI}', {i})"

    return (
        "named_struct("
        f"'present', {x} IS NOT NULL, "
        f"'scheme', lower({g(2)}), "
        f"'has_auth', {g(3)} != '', "
        f"'hostport', regexp_replace({g(4)}, r'(?s)^.*@', ''), "
        f"'path', {g(5)}, "
        f"'has_query', {g(6)} != '', "
        f"'query', {g(7)})"
    )


def fields_sql(p: str) -> str:
    """SQL struct of derived fields from a parts struct reference ``p``.

    Fields: valid, scheme, host, port_text, path (encoded, '/' when empty),
    query (encoded, as written), has_query.
    """
    hp = f"{p}.hostport"
    host = f"lower(regexp_extract({hp}, r'{_HOSTPORT}', 1))"
    port_all = f"regexp_extract({hp}, r'{_HOSTPORT}', 2)"
    port = f"regexp_extract({hp}, r'{_HOSTPORT}', 3)"
    valid = (
        f"({p}.present AND {p}.scheme IN ('http', 'https') AND {p}.has_auth "
        f"AND {hp} rlike r'{_HOSTPORT}' AND {host} != '' "
        f"AND ({host} LIKE '[%' OR NOT {host} rlike r'{_BAD_HOST}') "
        f"AND ({port_all} = '' OR {port} rlike r'^[0-9]*$'))"
    )
    return (
        "named_struct("
        f"'valid', {valid}, "
        f"'scheme', {p}.scheme, "
        f"'host', {host}, "
        f"'port_text', CASE WHEN {port} != '' THEN concat(':', {port}) ELSE '' END, "
        f"'path', CASE WHEN {p}.path = '' THEN '/' ELSE {encode_sql(p + '.path')} END, "
        f"'query', {encode_sql(p + '.query')}, "
        f"'has_query', {p}.has_query)"
    )


def key_sql(u: str) -> str:
    pairs = f"filter(split({u}.query, '&'), kq -> kq != '')"
    keyed = (
        f"transform({pairs}, kq -> named_struct('n', substring_index(kq, '=', 1), "
        f"'v', CASE WHEN instr(kq, '=') > 0 THEN substring(kq, instr(kq, '=') + 1) ELSE '' END, "
        f"'p', kq))"
    )
    ordered = f"transform(array_sort({keyed}), ks -> ks.p)"
    return (
        f"CASE WHEN {u}.valid THEN concat({u}.scheme, '://', {u}.host, {u}.port_text, {u}.path, "
        f"CASE WHEN size({ordered}) > 0 THEN concat('?', array_join({ordered}, '&')) ELSE '' END) END"
    )


def origin_sql(u: str) -> str:
    return f"CASE WHEN {u}.valid THEN concat({u}.scheme, '://', {u}.host, {u}.port_text) END"


def host_sql(u: str) -> str:
    return f"CASE WHEN {u}.valid THEN {u}.host END"


def robots_target_sql(u: str) -> str:
    """Path plus '?query' as requested, escapes normalised, for robots matching."""
    return (
        f"CASE WHEN {u}.valid THEN concat({u}.path, "
        f"CASE WHEN {u}.has_query AND {u}.query != '' THEN concat('?', {u}.query) ELSE '' END) END"
    )


_DERIVED = {
    "key": key_sql,
    "host": host_sql,
    "origin": origin_sql,
    "robots_target": robots_target_sql,
}


def with_url_columns(df: DataFrame, src: str, outputs: dict[str, str]) -> DataFrame:
    """Add URL-derived columns in staged projections.

    ``outputs`` maps a derived name ('key', 'host', 'origin', 'robots_target')
    to the output column name. The parts are computed once per row in a
    struct column that the next projection references, which keeps plans
    small and each regex evaluated once per row.
    """
    tmp_p, tmp_u = "__url_parts", "__url_fields"
    out = df.selectExpr("*", f"{parts_sql(_ref(src))} AS {tmp_p}")
    out = out.selectExpr("*", f"{fields_sql(tmp_p)} AS {tmp_u}")
    exprs = [f"{_DERIVED[what](tmp_u)} AS `{name}`" for what, name in outputs.items()]
    keep = [f"`{c}`" for c in df.columns if c not in outputs.values()]
    return out.selectExpr(*keep, *exprs)


def url_key(c: str) -> Column:
    """Canonical key of a URL column (NULL when it cannot be keyed).

    A single expression; inside DataFrame pipelines prefer
    ``with_url_columns``, which evaluates the regexes once per row.
    """
    return F.expr(key_sql(f"({fields_sql(f'({parts_sql(_ref(c))})')})"))


def url_host(c: str) -> Column:
    """Lower-case host without port; NULL when the URL cannot be parsed."""
    return F.expr(host_sql(f"({fields_sql(f'({parts_sql(_ref(c))})')})"))


def url_origin(c: str) -> Column:
    """``scheme://host[:port]`` in lower case; NULL when the URL cannot be parsed."""
    return F.expr(origin_sql(f"({fields_sql(f'({parts_sql(_ref(c))})')})"))


def strip_fragment(c) -> Column:
    return F.regexp_replace(_col(c), r"(?s)#.*$", "")


def host_allowed(host, domains) -> Column:
    """True when ``host`` equals an allowed domain or is a subdomain of one."""
    h = F.lower(_col(host))
    return F.exists(
        _col(domains),
        lambda d: (h == F.lower(d)) | h.endswith(F.concat(F.lit("."), F.lower(d))),
    )


def host_suffixes(host) -> Column:
    """Every dot-separated suffix of a host, the host itself first.

    Joining these against a table of allowed domains finds the site a host
    belongs to with an equi-join instead of a cross join.
    """
    h = _col(host)
    labels = F.split(h, r"\.")
    n = F.size(labels)
    return F.when(
        h.isNotNull(),
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.array_join(F.slice(labels, i + 1, n), "."),
        ),
    )


def resolve_url(base: str | None, href: str | None) -> str | None:
    """Resolve ``href`` against ``base`` (RFC 3986 section 5).

    Returns None when either is missing, resolution fails (for example
    'http://[bad') or the result is not an http(s) URL with a host.
    """
    if href is None or base is None:
        return None
    try:
        target = urljoin(base, href)
        parts = urlsplit(target)
    except ValueError:
        return None
    if parts.scheme.lower() not in ("http", "https") or not parts.netloc:
        return None
    return target
