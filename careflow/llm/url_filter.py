"""URL filter whose decisions reach redirects and aliases.

A url is judged by the longest rule that fits it. Pages without a rule take over the decision of urls
that are the same page: those linked by redirects, canonical links or the url's own canonical form,
directly or through others. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html.entities import html5
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.operators.components import connected_components


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def url_verdicts(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url, html).

    ``rule`` is the longest that fits (host and path together; then the first given), else null. Without a rule a
    page is blocked if a rule blocks one of its aliases and none allows one; otherwise it is allowed. A url
    that is null or has no ``://`` has an empty host and path, no aliases, and is allowed.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    groups = connected_components(same_page_links(pages), "left", "right")
    judged = groups.withColumn("ruled", _fit(F.col("node"), rules, "verdict"))
    decided = judged.groupBy("component").agg(F.max(F.col("ruled") == "block").alias("blocks"), F.max(F.col("ruled") == "allow").alias("allows"))
    blocked = groups.join(decided.filter("blocks and not coalesce(allows, false)"), "component").select(F.col("node").alias("url"), F.lit("block").alias("taken_over"))
    return pages.select("page_id", "url").join(blocked, "url", "left").select(
        "page_id", _host(F.col("url")).alias("host"), _path(F.col("url")).alias("path"), _fit(F.col("url"), rules, "name").alias("rule"),
        F.coalesce(_fit(F.col("url"), rules, "verdict"), "taken_over", F.lit("allow")).alias("verdict"))


def same_page_links(pages: DataFrame) -> DataFrame:
    """``(left, right)``: a page's url with what its html names as canonical or redirects to, and each of these urls with its canonical form."""
    pages = pages.filter(F.contains("url", F.lit("://")))
    tag = lambda kind: F.regexp_extract("html", rf"(?is)<{kind}[^>]*>", 0)
    value = lambda tag, name: F.regexp_extract(tag, rf"(?is)[\s\"'/]{name}\s*=\s*(\"[^\"]*|'[^']*|[^\s\"'>]+)", 1)
    canonical = value(tag(r"link\b[^>]*\brel\s*=\s*[\"']?canonical\b"), "href")
    refresh = value(tag(r"meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b"), "content")
    named = pages.select("url", F.posexplode(F.array(canonical, refresh)).alias("redirects", "link")).filter("link <> ''")
    link = _with(_decoded(F.regexp_replace("link", "^[\"']", "")), lambda x: F.when(F.col("redirects") == 1, _refresh_url(x)).otherwise(x))
    named = named.select("url", F.explode(F.array(_with(F.trim(F.regexp_replace(link, r"[\t\r\n]", "")), lambda x: _resolved(x, F.col("url"))))).alias("target"))
    named = named.filter(F.contains("target", F.lit("://")))
    forms = pages.select("url").union(named.select("target")).select(F.col("url").alias("left"), canonical_url(F.col("url")).alias("right"))
    return named.select(F.col("url").alias("left"), F.col("target").alias("right")).union(forms).filter("left <> right").distinct()


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _decoded(text: Column) -> Column:
    """An attribute's value with its character references decoded, each once."""
    names = F.str_to_map(F.lit("\x02".join(f"{k}\x01{v}" for k, v in html5.items())), F.lit("\x02"), F.lit("\x01"))
    part = r"(?s)&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z][A-Za-z0-9]*(?:;|(?![=A-Za-z0-9;]))|[^&]+|&"

    def decode(x: Column) -> Column:
        digits = F.regexp_extract(x, "^&#[xX]?0*([0-9a-fA-F]{1,8})", 1)  # more than any character has
        code = F.when(x.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10)).cast("long")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise("\ufffd")
        return F.when(x.startswith("&#") & (digits != ""), char).when(x.startswith("&"), F.coalesce(F.try_element_at(names, F.substring(x, 2, 99)), x)).otherwise(x)

    return F.when(text.contains("&"), F.array_join(F.transform(F.regexp_extract_all(text, F.lit(part), F.lit(0)), decode), "")).otherwise(text)


def _refresh_url(content: Column) -> Column:
    """The url in a refresh such as ``5; url='/next'``, quoted or not; empty if it only reloads the page."""
    rest = F.regexp_extract(content, r"(?is)^\s*[0-9.]*\s*[;,\s]\s*(?:url\s*=\s*)?(.*)$", 1)
    return F.regexp_replace(F.regexp_extract(rest, r"(?s)^(?:\"[^\"]*|'[^']*|[^\"'].*)", 0), "^[\"']", "")


def _resolved(link: Column, page: Column) -> Column:
    """The whole url of a link on a page; empty if the link is, or has a scheme without ``//``."""
    origin = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_replace(_path(page), "[^/]*$", "")
    path, rest = F.regexp_extract(link, r"(?s)^[^?#]*", 0), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    path = F.when(path.startswith("/"), path).when(path == "", _path(page)).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    return (F.when((link == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:(?!//)"), "")
            .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, "^[^/?#]*:", 0), link))
            .otherwise(F.concat(origin, _without_dots(path), rest)))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments carried out."""
    steps = F.split(F.regexp_replace(F.substring(path, 2, 1 << 30), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    walk = lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.array_append(done, step))
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/"))).otherwise(path)


def canonical_url(url: Column) -> Column:
    """The url without scheme differences, ``www.``, fragment, tracking parameters, closing slash and ``.html``."""
    host = F.regexp_replace(_host(url), r"^www\.", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(rf"^(?:{TRACKING})(?:=|$)")), "&")
    return F.concat(F.lit("https://"), host, F.regexp_replace(_path(url), r"(?:/|\.html?)$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fit(url: Column, rules: Sequence[Rule], give: str) -> Column:
    """Verdict or name of the longest rule that fits; rules are few, so they are part of the expression."""
    host, path, out = _host(url), _path(url), F.lit(None).cast("string")
    for r in sorted(reversed(rules), key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        out = F.when(fits, r.verdict if give == "verdict" else r.host + r.path).otherwise(out)
    return out
