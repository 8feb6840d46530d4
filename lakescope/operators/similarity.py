"""Cluster sets into connected components by exact Jaccard similarity, without an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakescope.operators.components import with_component
from lakescope.operators.joins import lookup
from lakescope.session import materialize

LARGE_BUCKET_THRESHOLD = 128
PIVOTS_PER_BUCKET = 4


def cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, bucket_limit: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Add `component` to `sets`, which must have a unique `id` and a non-empty array of distinct `tokens`.

    Two sets have an edge if their Jaccard similarity is at least `threshold`. Such sets must share one of their
    rarest tokens (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), so each set is bucketed by those only.
    Not every edge is needed for connectivity: sets in a bucket larger than `bucket_limit` are first compared
    with a few pivots to form seed components, and pairs within the same seed component are then skipped.
    """
    entries = materialize(_build_prefix_index(sets, threshold))
    pivot_ids = [
        min_by("id", xxhash64("id", lit(salt))) for salt in range(PIVOTS_PER_BUCKET)
    ]
    buckets = entries.groupBy("token").agg(
        count("*").alias("members"), array(*pivot_ids).alias("pivots")
    )
    large_buckets = buckets.filter(col("members") > bucket_limit)
    if large_buckets.isEmpty():
        seeded = sets.withColumn("seed", col("id"))
        entries = entries.withColumn("seed", col("id"))
    else:
        large_bucket_entries = lookup(entries, large_buckets, ["token"], "inner")
        pivot_pairs = large_bucket_entries.select(
            col("id").alias("a"), explode("pivots").alias("b")
        )
        edges = _verify_pairs(
            pivot_pairs, sets.withColumn("seed", col("id")), threshold
        )
        seeded = materialize(
            with_component(sets, "id", edges).withColumnRenamed("component", "seed")
        )
        entries = materialize(lookup(entries, seeded.select("id", "seed"), ["id"]))
    edges = _verify_pairs(
        _generate_candidate_pairs(entries, threshold, bucket_limit), seeded, threshold
    )
    return with_component(seeded, "seed", edges).drop("seed")


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set's rarest tokens as (token, id, size, rest, bits), where `rest` counts tokens from that one on.

    `bits` is an XOR bitmap of the set's tokens, so Hamming distance is a lower bound on the number of differing tokens.
    """
    tokens = sets.select("id", explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(count("*").alias("used_by"))
    tokens_by_frequency = sort_array(collect_list(struct("used_by", "token")))
    return (
        lookup(tokens, token_counts, ["token"], "inner")
        .groupBy("id")
        .agg(
            tokens_by_frequency.alias("tokens"),
            expr("bit_xor(shiftleft(1L, hash(token)))").alias("bits"),
        )
        .select(
            "id",
            "bits",
            size("tokens").alias("size"),
            posexplode("tokens").alias("passed", "entry"),
        )
        .withColumn("rest", col("size") - col("passed"))
        .filter(
            col("rest") * threshold.denominator >= col("size") * threshold.numerator
        )
        .filter(col("entry.used_by") > 1)
        .select("entry.token", "id", "size", "rest", "bits")
    )


def _generate_candidate_pairs(
    entries: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Generate pairs within a bucket that are not yet connected and have enough tokens left to meet the threshold.

    The smaller set of a matching pair must be `strong`, meaning it has enough tokens left to match a set of its own
    size (Bayardo, Ma and Srikant, 2007). Pairs with no `strong` set are never joined, regardless of bucket size.
    Each bucket's largest component is excluded from the probe side, and buckets are salted into tiles for separate
    tasks. A bitmap filter in the join (Sandes, Teodoro and Melo, 2020) prunes pairs whose bitmaps differ too much,
    so two dissimilar clusters in one bucket produce no pairs.
    """
    component_sizes = entries.groupBy("token", "seed").agg(count("*").alias("members"))
    largest_components = component_sizes.groupBy("token").agg(
        F.max(struct("members", "seed")).seed.alias("largest")
    )
    entries = materialize(
        lookup(entries, largest_components, ["token"], "inner")
        .withColumn("settled", col("seed") == col("largest"))
        .withColumn("strong", _meets_threshold(col("rest"), 2 * col("size"), threshold))
        .drop("largest")
    )
    tile_counts = entries.groupBy("token", "strong").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    members = lookup(entries, tile_counts, ["token", "strong"], "inner")
    members = members.withColumn("tile", pmod(xxhash64("id"), "tiles"))
    # On the probe side, `strong` becomes a join key that selects which members to match.
    probes = (
        entries.filter(~col("settled"))
        .withColumn(
            "strong", explode(expr("if(strong, array(true, false), array(true))"))
        )
        .transform(lookup, tile_counts, ["token", "strong"], "inner")
        .withColumn("tile", explode(expr("sequence(0, tiles - 1)")))
    )
    size_sum = col("a.size") + col("b.size")
    max_overlap = (size_sum - bit_count(col("a.bits").bitwiseXOR(col("b.bits")))) / 2
    return (
        probes.alias("a")
        .join(members.alias("b"), ["token", "strong", "tile"])
        .filter(col("b.settled") | (col("a.seed") < col("b.seed")))
        .filter(
            _meets_threshold(
                least("a.rest", "b.rest", max_overlap), size_sum, threshold
            )
        )
        .select(col("a.id").alias("a"), col("b.id").alias("b"))
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the seed component IDs of candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.filter(col("a") != col("b")).distinct()
    for side in "ab":
        side_sets = sets.select("id", "tokens", "seed").toDF(
            side, f"{side}_tokens", f"{side}_seed"
        )
        pairs = lookup(pairs, side_sets, [side], "inner")
    overlap = size(array_intersect("a_tokens", "b_tokens"))
    is_similar = _meets_threshold(
        overlap, size("a_tokens") + size("b_tokens"), threshold
    )
    return pairs.filter(is_similar).select("a_seed", "b_seed")
