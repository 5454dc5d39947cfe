"""Edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into one more segment than the number of allowed edits, any similar string contains
one of the segments unchanged, at nearly the same position. This finds candidates with a few join keys per
string, but a frequent segment such as "stadium" would cause a near-Cartesian join. Strings that share a
frequent segment are therefore joined on their *deletion variants* instead: the strings left after a few
deletions. Similar strings always share a variant and others rarely do. Both strategies are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment_key(length_column: str, shift: Column, num_segments: int) -> Column:
    """Return the join key of segment ``piece`` for the given string length, shifted right by ``shift`` characters."""
    width = F.expr(f"CAST({length_column} DIV {num_segments} AS int)")
    return F.xxhash64(
        "block",
        length_column,
        "piece",
        F.substr("text", F.col("piece") * width + shift + 1, width),
    )


def _generate_deletion_keys(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate a ``key`` per variant with up to ``max_edits`` deletions. Deleting past the end is a no-op."""
    variants_df = df.selectExpr("block", "text", "text AS remnant", "1 AS cut")
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "cut", F.expr("explode(sequence(cut, length(remnant) + 1))")
        )
        variants_df = variants_df.withColumn(
            "remnant", F.expr("overlay(remnant, '', cut, 1)")
        )
    return variants_df.select(
        "block", "text", F.xxhash64("block", "remnant").alias("key")
    ).distinct()


def _find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    aliased_df = right.selectExpr("block", "key", "text AS other")
    pairs_df = left.join(aliased_df, ["block", "key"]).filter("text <> other")
    return pairs_df.selectExpr(
        "block", "least(text, other) AS text_a", "greatest(text, other) AS text_b"
    )


def edit_distance_self_join(df: DataFrame, max_edits: int) -> DataFrame:
    """Return pairs of different strings in the same block whose Levenshtein distance is at most ``max_edits``.

    Args:
        df: Distinct rows of ``block`` (the blocking key) and ``text``. It is read several times.
        max_edits: Maximum number of insertions, deletions and substitutions between paired strings.

    Returns:
        Rows of block, text_a, text_b and distance, with text_a sorting before text_b.
    """
    num_segments = max_edits + 1
    segments_df = df.selectExpr(
        "block",
        "text",
        "length(text) AS size",
        f"explode(sequence(0, {max_edits})) AS piece",
    )
    index_df = segments_df.select(
        "block",
        "text",
        "size",
        _segment_key("size", F.lit(0), num_segments).alias("key"),
    )
    shifted_keys = F.array(
        *(
            _segment_key("partner_size", F.lit(shift), num_segments)
            for shift in range(-max_edits, max_edits + 1)
        )
    )
    probe_df = segments_df.withColumn(
        "partner_size", F.expr(f"explode(sequence(size, size + {max_edits}))")
    ).select("block", "text", F.explode(F.array_distinct(shifted_keys)).alias("key"))

    # A segment is a hot key once it would give a string more candidates than the string has deletion variants.
    variant_count = F.pow("size", max_edits) / F.factorial(F.lit(max_edits))
    hot_keys_df = (
        index_df.groupBy("key", "size")
        .count()
        .filter(F.col("count") > variant_count)
        .select("key")
    )
    segment_pairs_df = _find_candidate_pairs(
        probe_df, index_df.join(hot_keys_df, "key", "left_anti")
    )
    deletion_keys_df = _generate_deletion_keys(
        probe_df.join(hot_keys_df, "key", "left_semi")
        .select("block", "text")
        .distinct(),
        max_edits,
    )

    candidates_df = segment_pairs_df.unionByName(
        _find_candidate_pairs(deletion_keys_df, deletion_keys_df)
    )
    distances_df = candidates_df.withColumn(
        "distance", F.levenshtein("text_a", "text_b", max_edits).cast("bigint")
    )
    return distances_df.filter("distance >= 0").distinct()
