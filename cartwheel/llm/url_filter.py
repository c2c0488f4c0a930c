"""URL rules held in a cascade of Bloom filters: exact answers, no join with the corpus.

A rule such as ``example.net/en/`` fits its host, all its subdomains, and every path that starts
with its path. A rule's path ends with a slash, so the rules that can fit an address are few
``host/path/`` keys cut from the address itself. Whether a key is listed is answered by filters:
the first holds the listed keys, the second the corpus's keys that pass the first by chance, the
third the listed keys that pass the second by chance, and so on until nothing passes by chance.
For every key of the corpus that the cascade was built over the answer is exact.

The filters' size follows the rule list (a few bytes a rule, growing with the logarithm of the
corpus), so they reach the executors as scalar values.

- An address that is null or has no ``://`` has an empty host and path, and no rule.
- An empty table gives an empty result. Only `page_id` and `url` are read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartwheel.llm.corpus import written
from cartwheel.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A cascade of this many listed keys takes about 100 MB; longer lists are refused.
MAX_LISTED = 20_000_000

CRAWL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address, both empty where it has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_keys(host: Column, path: Column, labels: int, slashes: int) -> list[Column]:
    """All keys of rules that would fit the address, with at most so many labels and slashes.

    A key is null where the host has too few labels or the path too few slashes.
    """
    return [
        F.when(
            (F.size(F.split(host, r"\.")) >= k) & (F.length(path) - F.length(F.replace(path, F.lit("/"))) >= j),
            F.concat(F.substring_index(host, ".", -k), F.substring_index(path, "/", j), F.lit("/")))
        for k in range(1, labels + 1) for j in range(1, slashes + 1)
    ]


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a one-row table with its bits in an array of longs."""

    bits: DataFrame
    size: int
    hashes: int

    @classmethod
    def of(cls, keys: DataFrame, count: int, chance: float) -> Level:
        """The filter of `keys` that other keys pass with about the given chance."""
        hashes = max(1, round(-math.log2(chance)))
        size = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
        words = (
            keys.select(F.explode(F.array(*(_position("key", seed, size) for seed in range(hashes)))).alias("at"))
            .groupBy(F.expr("at div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
        )
        filled = words.agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
        return cls(written(filled.select(F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(size // 64 - 1).cast("long")),
            lambda word: F.coalesce(F.try_element_at("words", word), F.lit(0).cast("long")),
        ).alias("bits")), "url-filter-level"), size, hashes)

    def passes(self, key: Column) -> Column:
        bits = self.bits.scalar()
        result = F.lit(True)
        for seed in range(self.hashes):
            at = _position(key, seed, self.size)
            word = F.get(bits, F.floor(at / 64).cast("int"))
            result = result & (F.getbit(word, (at % 64).cast("int")) == 1)
        return result


def _position(key: Column | str, seed: int, size: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(size).cast("long"))


def build_cascade(listed: DataFrame, corpus_keys: DataFrame) -> list[Level]:
    """Filters that tell, for every key of `corpus_keys`, whether it is in `listed` (column `key`)."""
    listed = written(listed.select("key").distinct(), "url-filter-listed")
    count = listed.count()
    if count > MAX_LISTED:
        raise ValueError(f"{count} listed keys; a cascade holds at most {MAX_LISTED}, split the list")
    if not count:
        return []
    universe = corpus_keys.agg(F.approx_count_distinct("key")).first()[0]
    levels = [Level.of(listed, count, min(0.5, count / max(universe, 1)))]
    encoded, tested = listed, corpus_keys.distinct().join(listed, "key", "left_anti")
    while True:
        passing = written(tested.where(levels[-1].passes(F.col("key"))), "url-filter-passing")
        count = passing.count()
        if not count:
            return levels
        levels.append(Level.of(passing, count, 0.5))
        encoded, tested = passing, encoded


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether the cascade lists a key of its corpus."""
    answer = F.lit(False)
    for level in reversed(levels):
        answer = level.passes(key) & ~answer
    return answer


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, the longest fitting rule and its verdict for every page.

    `rules` has the columns `verdict` and `key`; a page without a rule gets `default`.
    """
    labels, slashes = rules.agg(
        F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))),
        F.max(F.length("key") - F.length(F.replace("key", F.lit("/"))))).first()
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), labels or 0, slashes or 0)
    corpus_keys = parts.select(F.explode(F.array_compact(F.array(*keys))).alias("key"))
    fitting = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")]
    for row in rules.select("verdict").distinct().orderBy("verdict").collect():
        cascade = build_cascade(rules.where(F.col("verdict") == row.verdict), corpus_keys)
        fitting += [
            F.when(is_listed(cascade, key), F.struct(
                F.length(key).alias("length"), key.alias("rule"), F.lit(row.verdict).alias("verdict")))
            for key in keys
        ]
    return parts.withColumn("best", F.array_max(F.array(*fitting))).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    """A list of (verdict, key) as a table."""
    rows = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(k).alias("key")) for v, k in rules))
    return spark.range(1).select(F.inline(rows))


def judge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the crawl's address rules."""
    return judge_pages(read_table(spark, data_dir, "pages"), rule_table(spark, CRAWL_RULES))
