"""An exact edit-distance self-join.

Each text is split into ``k + 1`` segments. After at most ``k`` edits, at least one segment is
unchanged and near its original position, so every similar text contains it there (Li et al.,
"Pass-Join", VLDB 2011). Texts are bucketed by segment and compared only within a bucket.

Frequent segments, such as a common prefix, cause bucket skew. Texts in skewed buckets are joined on
their rarest n-grams instead (:mod:`weftworks.operators.rare_grams`). There are no false negatives.

A *member* is a text assigned to a bucket. It is an *anchor*, the longer text of a pair, if the
bucket was derived from its own segments. ``span`` is the length of the bucket's anchors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.operators.filters import where_parsed
from weftworks.operators.rare_grams import join_on_rarest_ngrams
from weftworks.runtime import measured, get_task_count

BUCKET_ANCHORS = 256


@dataclass(frozen=True)
class Tolerance:
    """Maximum edit distance for a pair: ``edits`` plus ``percent`` of the longer text's length."""

    edits: int = 0
    percent: int = 0

    def __post_init__(self):
        if self.edits < 0 or not 0 <= self.percent < 100:
            raise ValueError(
                "edits must not be negative, and percent must be from 0 to 99"
            )

    def allowed(self, longer_length: Column) -> Column:
        return (
            F.floor(longer_length.cast("bigint") * self.percent / 100) + self.edits
        ).cast("int")

    def longest_partner(self, length: Column) -> Column:
        return F.floor((length + self.edits) * 100.0 / (100 - self.percent)).cast("int")


def similarity_score(
    left_column: str, right_column: str, distance_column: str
) -> Column:
    """Return normalized edit similarity, from 0 (every character edited) to 100 (identical)."""
    return 100 * (
        1
        - F.col(distance_column)
        / F.greatest(F.length(left_column), F.length(right_column))
    )


def find_similar_pairs(
    texts: DataFrame,
    text_column: str,
    tolerance: Tolerance,
    within: Sequence[str] = (),
    across: str | None = None,
    bucket_anchors: int = BUCKET_ANCHORS,
) -> DataFrame:
    """Find all row pairs whose texts have a non-zero Levenshtein distance within ``tolerance``.

    Distance is measured in code points. Paired rows must match on the ``within`` columns and, if
    given, differ in the boolean column ``across``. Texts must be distinct per group and side.

    Returns the rows as structs ``a`` and ``b``, in ascending text order, with their distance in
    ``edits``. ``texts`` is scanned several times and should be materialized.
    """
    candidates_df = generate_candidate_pairs(
        texts, text_column, tolerance, within, across, bucket_anchors
    )
    return _verify_candidates(candidates_df, text_column, within)


def generate_candidate_pairs(
    texts: DataFrame,
    text_column: str,
    tolerance: Tolerance,
    within: Sequence[str] = (),
    across: str | None = None,
    bucket_anchors: int = BUCKET_ANCHORS,
) -> DataFrame:
    """Generate the (``longer``, ``shorter``) row pairs that :func:`find_similar_pairs` verifies."""
    length_buckets_df = _bucket_by_length(texts, text_column, tolerance, within)
    # The number of segments to probe is quadratic in the allowed edits, so it is cheaper to
    # compare a few very long texts directly.
    is_rare_length = F.col("of_length") <= F.least("allowed", F.lit(bucket_anchors))
    members_df = _bucket_by_segment(
        length_buckets_df.where(~is_rare_length)
    ).unionByName(length_buckets_df.where(is_rare_length))

    # Even a bucket with a few anchors of a rare length is skewed if many shorter texts map to it.
    pair_count = (F.count_if("is_anchor") * F.count("*").cast("double")).alias("pairs")
    # Texts no longer than the edit limit all match each other, so no filter can prune them.
    bucket_sizes_df = (
        members_df.where(F.col("span") > F.col("allowed"))
        .groupBy("bucket")
        .agg(pair_count)
    )
    skewed_buckets_df = bucket_sizes_df.where(F.col("pairs") > bucket_anchors**2)
    if skewed_buckets_df.isEmpty():
        return _join_within_buckets(members_df, across)

    skewed_buckets_df = measured(skewed_buckets_df)
    row = F.col("row")
    index_key, probe_key = (
        F.xxhash64(side, *(row[name] for name in within))
        for side in _join_sides(across)
    )
    skewed_texts_df = (
        members_df.join(skewed_buckets_df, "bucket", "left_semi")
        .groupBy("row", "text")
        .agg(F.max("is_anchor").alias("is_anchor"))
        .withColumn("allowed", tolerance.allowed(F.length("text")))
        .withColumns({"offers": index_key, "seeks": probe_key})
    )
    unskewed_pairs_df = _join_within_buckets(
        members_df.join(skewed_buckets_df, "bucket", "left_anti"), across
    )
    return unskewed_pairs_df.unionByName(join_on_rarest_ngrams(skewed_texts_df))


def _bucket_by_length(
    texts: DataFrame, text_column: str, tolerance: Tolerance, within: Sequence[str]
) -> DataFrame:
    """Assign each text to a bucket for every equal or greater length that a match can have."""
    length = F.length(text_column)
    anchor_length = F.col("span")
    length_counts_df = texts.groupBy(length.alias("span")).agg(
        F.count("*").alias("of_length")
    )
    return (
        texts.repartition(get_task_count(texts.sparkSession))
        .withColumn(
            "span", F.explode(F.sequence(length, tolerance.longest_partner(length)))
        )
        # Small enough to broadcast: n distinct lengths require n * n / 2 characters of input.
        .join(F.broadcast(length_counts_df), "span")
        .select(
            F.xxhash64(*within, anchor_length).alias("bucket"),
            F.struct(
                text_column, *(name for name in texts.columns if name != text_column)
            ).alias("row"),
            F.col(text_column).alias("text"),
            anchor_length,
            tolerance.allowed(anchor_length).alias("allowed"),
            (anchor_length == length).alias("is_anchor"),
            "of_length",
        )
    )


def _bucket_by_segment(members_df: DataFrame) -> DataFrame:
    """Reassign each member to one bucket per segment and candidate position of that segment."""
    anchor_length = F.col("span")
    max_edits = F.col("allowed")
    length = F.length("text")
    segment, shift, start, width = map(F.col, ("segment", "shift", "start", "width"))

    def get_boundary(index: Column) -> Column:
        return F.floor(index.cast("bigint") * anchor_length / (max_edits + 1)).cast(
            "int"
        )

    # Some unchanged segment has at most `segment` edits before it and the remaining edits after it.
    length_diff = length - anchor_length
    edits_after = max_edits - segment
    min_shift = F.greatest(-segment, length_diff - edits_after, -start)
    max_shift = F.least(segment, length_diff + edits_after, length - width - start)
    bucket_key = F.xxhash64(
        "bucket", segment, F.substr("text", start + shift + 1, width)
    )
    return (
        members_df.withColumn("segment", F.explode(F.sequence(F.lit(0), max_edits)))
        .withColumns(
            {
                "start": get_boundary(segment),
                "width": get_boundary(segment + 1) - get_boundary(segment),
            }
        )
        .where(min_shift <= max_shift)
        .withColumn("shift", F.explode(F.sequence(min_shift, max_shift)))
        .withColumns(
            {"bucket": bucket_key, "is_anchor": F.col("is_anchor") & (shift == 0)}
        )
        .select(members_df.columns)
    )


def _join_sides(across: str | None) -> tuple[Column, Column]:
    """Return a member's own join side and the side that its matches must be on."""
    return (
        (F.col("row")[across], ~F.col("row")[across])
        if across
        else (F.lit(True), F.lit(True))
    )


def _join_within_buckets(members_df: DataFrame, across: str | None) -> DataFrame:
    anchors_df = members_df.where("is_anchor")
    index_key, probe_key = (
        F.xxhash64("bucket", side).alias("key") for side in _join_sides(across)
    )
    # Prevent a broadcast join: Spark's size estimates ignore the fan-out from texts to members.
    longer_df = anchors_df.select(
        probe_key, F.col("row").alias("longer"), "allowed"
    ).hint("merge")
    return longer_df.join(
        members_df.select(index_key, F.col("row").alias("shorter")), "key"
    ).drop("key")


def _verify_candidates(
    candidates_df: DataFrame, text_column: str, within: Sequence[str]
) -> DataFrame:
    longer = F.col("longer")
    shorter = F.col("shorter")
    longer_text = longer[text_column]
    shorter_text = shorter[text_column]
    # Equal-length pairs appear in both orders and bucket hashes can collide, so check order and group.
    is_valid_pair = (F.length(longer_text) > F.length(shorter_text)) | (
        longer_text > shorter_text
    )
    for name in within:
        is_valid_pair &= longer[name].eqNullSafe(shorter[name])
    # With a threshold, levenshtein uses a banded algorithm and returns -1 if it is exceeded.
    edit_distance = F.call_function(
        "levenshtein", longer_text, shorter_text, F.col("allowed")
    )
    distances_df = candidates_df.where(is_valid_pair).withColumn(
        "edits", edit_distance.cast("bigint")
    )
    # A plain filter would be pushed down into the join condition, ahead of cheaper predicates.
    matches_df = where_parsed(distances_df, F.col("edits") > 0)
    a = F.least(longer, shorter).alias("a")
    b = F.greatest(longer, shorter).alias("b")
    return matches_df.select(a, b, "edits").distinct()


def symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return each pair twice: once unchanged and once with ``a`` and ``b`` swapped."""
    swapped = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    passthrough_columns = [name for name in pairs_df.columns if name not in ("a", "b")]
    return pairs_df.select(
        F.inline(F.array(F.struct("a", "b"), swapped)), *passthrough_columns
    )
