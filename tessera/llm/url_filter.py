"""URL filter: host and path rules first, then a list of blocked URLs behind a Bloom filter.

The list may hold billions of URLs. A blocked Bloom filter of bounded size, one row per
block, lets most pages pass without a shuffle. Only possible hits are joined with the list
itself, which removes the filter's false positives, so the result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table


class Rule(NamedTuple):
    """``verdict`` for a host, all its subdomains, and every path that begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

#: Bits set for a URL, all within one block of four longs, so that a lookup reads one row.
PROBES, BLOCK_LONGS = 8, 4
BITS_PER_URL = 16
#: 2**18 blocks are 8 MB of bits: the filter is always small enough to broadcast. Longer
#: lists fill it more, which sends more pages to the exact join but changes no verdict.
MAX_BLOCKS = 1 << 18

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, fragment, campaign parameters or closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w*|ref|fbclid|gclid)(=|$)"))
    query = F.array_join(F.array_sort(kept), "&")
    place = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat(place, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, else null."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> list[Column]:
    """The bits of a URL within its block, as one mask for each long."""
    spots = F.xxhash64(url, F.lit("bits"))
    at = [F.shiftrightunsigned(spots, 8 * i).bitwiseAND(F.lit(64 * BLOCK_LONGS - 1)) for i in range(PROBES)]
    masks = []
    for long in range(BLOCK_LONGS):
        mask = F.lit(0).cast("long")
        for a in at:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), a.bitwiseAND(F.lit(63)).cast("int"))
            mask = mask.bitwiseOR(F.when(F.shiftright(a, 6) == long, bit).otherwise(F.lit(0).cast("long")))
        masks.append(mask)
    return masks


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """``(block, bits_0 .. bits_3)`` of the URLs in column ``url``: at most ``blocks`` rows."""
    masks = urls.select(_block(F.col("url"), blocks).alias("block"), *[m.alias(f"bits_{i}") for i, m in enumerate(_bits(F.col("url")))])
    return masks.groupBy("block").agg(*[F.bit_or(f"bits_{i}").alias(f"bits_{i}") for i in range(BLOCK_LONGS)])


def judge_urls(
    pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list[Rule] = RULES
) -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every page.

    A rule's verdict stands. Without a rule, a page is blocked if ``listed`` (column
    ``url``, any spelling, repeats and nulls allowed) holds its canonical URL, else
    allowed. A null URL, or one without ``://``, has an empty host and path and is allowed.
    """
    urls = cut_lineage(listed.select(canonical_url(F.col("url")).alias("url")).where("url IS NOT NULL").distinct())
    wanted = -(-urls.count() * BITS_PER_URL // (64 * BLOCK_LONGS))
    blocks = min(MAX_BLOCKS, 1 << max(0, wanted - 1).bit_length())
    held = bloom_filter(urls, blocks)
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = (
        pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), canonical_url(F.col(url_col)).alias("url"))
        .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("block", F.when(F.col("fit").isNull(), _block(F.col("url"), blocks)))
    )
    masks = _bits(F.col("url"))
    inside = F.lit(True)
    for i, m in enumerate(masks):
        inside = inside & (F.col(f"bits_{i}").bitwiseAND(m) == m)
    probed = judged.join(F.broadcast(held), "block", "left").withColumn("possible", F.coalesce(inside, F.lit(False)))
    columns = [F.col("id").alias(id_col), "host", "path", "fit.rule"]
    clear = probed.where(~F.col("possible")).select(*columns, F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"))
    on_list = urls.withColumn("listed", F.lit(True))
    checked = probed.where("possible").join(on_list, "url", "left")
    return clear.unionAll(checked.select(*columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))


def judge_page_table(spark: SparkSession, data_dir: str, listed: DataFrame) -> DataFrame:
    """A verdict for every page of the table."""
    return judge_urls(read_table(spark, data_dir, "pages"), listed)
