"""SimHash fingerprints and search within a Hamming radius.

Every distinct word of a text votes on 64 bits with the bits of its hash,
weighted by its length (long words say more about a text); the majority gives
the fingerprint.  To find all fingerprints within a radius r, the 64 bits are
cut into blocks: two fingerprints that differ in at most r bits agree on all
but r blocks, so one table per choice of the agreeing blocks, keyed on them,
finds every match, and the exact distance is checked on what meets there.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
RADIUS = 3
# More blocks than the radius: longer keys, so fewer chance meetings.
BLOCKS = 6


def _terms(text: Column) -> Column:
    """Distinct lower-cased words; a text without any is its own only term."""
    words = F.array_remove(F.array_distinct(
        F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")), "")
    return F.when(F.size(words) > 0, words).otherwise(F.array(text))


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long): one row per distinct key, from
    all of its ``text``.  A null text counts as empty; equal texts have equal
    fingerprints.  Votes are summed before the shuffle, which moves one row
    of counters per text."""
    votes = (texts.select(*keys, F.explode_outer(_terms(F.coalesce(text, F.lit("")))).alias("_term"))
                  .select(*keys, F.xxhash64("_term").alias("_hash"),
                          F.least(F.length("_term"), F.lit(16)).cast("long").alias("_weight")))
    # Bits i and i + 32 share a counter: each half holds a sum below 2^31.
    pair = F.lit((1 << 32) | 1)
    half = BITS // 2
    counted = votes.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *[
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(pair) * F.col("_weight")).alias(f"_v{i}")
        for i in range(half)])
    bits = F.lit(0).cast("long")
    for i in range(half):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright(f"_v{i}", 32)
        for votes_for, bit in ((low, i), (high, i + half)):
            mask = F.lit((1 << bit) - (1 << BITS if bit == BITS - 1 else 0)).cast("long")
            bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("_total"), mask)
                                   .otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, bits.alias("fingerprint"))


def distance(a: Column | str, b: Column | str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(F.expr(f"{a} ^ {b}") if isinstance(a, str) else a.bitwiseXOR(b))


def likeness(a: str, b: str) -> Column:
    """Estimated cosine similarity of the texts behind two fingerprints: 1
    when they agree, about 0 when they are unrelated."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def _block_keys(fingerprint: str, radius: int, blocks: int) -> Column:
    """One (table, key) per choice of the blocks that may differ."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for table, kept in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept)
        mask -= 1 << BITS if mask >= 1 << (BITS - 1) else 0
        keys.append(F.struct(F.lit(table).alias("block_table"),
                             F.col(fingerprint).bitwiseAND(F.lit(mask).cast("long")).alias("key")))
    return F.explode(F.array(*keys))


def search_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS,
                  blocks: int = BLOCKS) -> DataFrame:
    """All fingerprints of ``prints`` within ``radius`` bits of each distinct
    ``fingerprint`` of ``queries``: columns ``fingerprint``, ``found`` and
    ``n_rows`` (rows of ``prints`` that carry it).  Complete for any radius
    below ``blocks``.  Rows with one fingerprint are searched once, whatever
    their number."""
    probe = queries.select("fingerprint").where("fingerprint is not null").distinct()
    store = (prints.where("fingerprint is not null").groupBy(F.col("fingerprint").alias("found"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))
    left = probe.select("fingerprint", _block_keys("fingerprint", radius, blocks).alias("b"))
    right = store.select("found", "n_rows", _block_keys("found", radius, blocks).alias("b"))
    return (left.select("fingerprint", "b.*").join(right.select("found", "n_rows", "b.*"),
                                                   ["block_table", "key"])
                .where(distance("fingerprint", "found") <= radius)
                .select("fingerprint", "found", "n_rows").distinct())
