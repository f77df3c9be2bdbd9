"""Candidate generation for edit-distance joins on texts with many common substrings.

After at most ``k`` edits, at least one of any ``k + 1`` disjoint n-grams of a text is unchanged and
near its original position. Any such set works, so each text uses its rarest n-grams, at the width
with the lowest total frequency. A prefix shared by all texts is never selected, and there are no
false negatives.

With the selected n-grams indexed from 0, left to right, some unchanged n-gram ``i`` has ``i`` edits
before it and at most ``k - i`` after it. This bounds its shift relative to either end of the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.runtime import measured, get_task_count

_WIDTHS = [1, 2, 4, 6]
_LETTER_MASK_COLUMNS = ["letters_0", "letters_1"]
_DETAIL_COLUMNS = ["text", "length", *_LETTER_MASK_COLUMNS]


def join_on_rarest_ngrams(texts_df: DataFrame) -> DataFrame:
    """Return candidate (``longer``, ``shorter``) row pairs that may be within ``allowed`` edits.

    Expects the columns ``row``, ``text``, ``allowed``, ``is_anchor`` (whether the row can be the
    longer of a pair) and two hashed join keys: an anchor's ``seeks`` must equal its match's
    ``offers``. An anchor's length must exceed its allowed edits. Pairs are not deduplicated.
    """
    mask_exprs = {
        name: _letter_bitmask(F.col("text"), i)
        for i, name in enumerate(_LETTER_MASK_COLUMNS)
    }
    derived_columns = {
        "id": F.monotonically_increasing_id(),
        "length": F.length("text"),
        **mask_exprs,
    }
    repartitioned_df = texts_df.repartition(
        get_task_count(texts_df.sparkSession), "text"
    )
    texts_df = measured(repartitioned_df.withColumns(derived_columns))
    index_df = _extract_ngrams(texts_df, "offers", F.lit(1))
    probes_df = measured(
        _select_rarest_ngrams(
            _extract_ngrams(texts_df.where("is_anchor"), "seeks", F.col("width")),
            index_df,
        )
    )

    def join_text_details(
        ngrams_df: DataFrame, side: str, *extra_columns: str
    ) -> DataFrame:
        detail_columns = (
            F.col(name).alias(f"{side}_{name}") for name in _DETAIL_COLUMNS
        )
        row = F.col("row").alias(side)
        return ngrams_df.join(texts_df, "id").select(
            "gram", "start", row, *detail_columns, *extra_columns
        )

    edits_before = F.col("number")
    edits_after = F.col("allowed") - F.col("number")
    # A match is never longer than its anchor, so a right shift needs an insertion before the
    # n-gram and a deletion after it.
    shifts = F.sequence(-edits_before, F.least(edits_before, edits_after))
    anchors_df = (
        join_text_details(probes_df, "longer", "allowed", "number")
        .withColumn("shift", F.explode(shifts))
        .withColumn("start", F.col("start") + F.col("shift"))
    )
    matched_ngrams_df = index_df.select("id", "gram", "start").join(
        probes_df, "gram", "left_semi"
    )
    candidates_df = join_text_details(matched_ngrams_df, "shorter")
    length_diff = F.col("shorter_length") - F.col("longer_length")
    hamming_distance = sum(
        F.expr(f"bit_count(longer_{name} ^ shorter_{name})")
        for name in _LETTER_MASK_COLUMNS
    )
    length_filter = (length_diff <= 0) & (
        F.abs(length_diff - F.col("shift")) <= edits_after
    )
    bitmask_filter = hamming_distance <= 2 * F.col("allowed") + length_diff
    return (
        anchors_df.hint("merge")
        .join(candidates_df, ["gram", "start"])
        .where(
            length_filter
            & bitmask_filter
            & _nearer_end_within_tolerance(edits_before, edits_after)
        )
        .select("longer", "allowed", "shorter")
    )


def _nearer_end_within_tolerance(edits_before: Column, edits_after: Column) -> Column:
    """Check that the substrings from the shared n-gram to the nearer end meet their edit limit."""
    starts = {
        "longer_text": F.col("start") - F.col("shift"),
        "shorter_text": F.col("start"),
    }
    prefixes = (F.substr(column, F.lit(1), start) for column, start in starts.items())
    suffixes = (F.substr(column, start + 1) for column, start in starts.items())
    prefix_distance = F.call_function("levenshtein", *prefixes, edits_before)
    suffix_distance = F.call_function("levenshtein", *suffixes, edits_after)
    return (
        F.when(2 * F.col("start") < F.col("shorter_length"), prefix_distance).otherwise(
            suffix_distance
        )
        >= 0
    )


def _extract_ngrams(texts_df: DataFrame, key_column: str, stride: Column) -> DataFrame:
    width, start = F.col("width"), F.col("start")
    ngram_hash = F.xxhash64(key_column, F.substr("text", start + 1, width)).alias(
        "gram"
    )
    return (
        texts_df.withColumn("width", F.explode(F.lit(_WIDTHS)))
        .where(width <= F.col("length"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("length") - width, stride))
        )
        .select("id", "length", "allowed", width, start, ngram_hash)
    )


def _select_rarest_ngrams(
    disjoint_ngrams_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Select each anchor's ``allowed + 1`` disjoint, equal-width n-grams with the fewest matches.

    Frequencies are counted per position, since an n-gram from a common prefix may be rare at the
    end of a text.
    """
    num_required = F.col("allowed") + 1
    frequency = F.coalesce("count", F.lit(0))
    frequency_window = Window.partitionBy("id", "width").orderBy(frequency, "start")
    ngram_sets_df = (
        disjoint_ngrams_df.where(F.col("width") * num_required <= F.col("length"))
        .join(
            measured(index_df.groupBy("gram", "start").count()),
            ["gram", "start"],
            "left",
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") <= num_required)
        .groupBy("id", "width")
        .agg(
            F.sum(frequency).alias("cost"),
            F.collect_list(F.struct("start", "gram")).alias("grams"),
        )
    )
    rarest_df = ngram_sets_df.groupBy("id").agg(
        F.min_by("grams", F.struct("cost", "width")).alias("grams")
    )
    numbered_df = rarest_df.select(
        "id", F.posexplode(F.sort_array("grams")).alias("number", "chosen")
    )
    return numbered_df.select("id", "number", "chosen.*")


def _letter_bitmask(text: Column, word_index: int) -> Column:
    """Return one 64-bit word of the text's character bitmask.

    Across the full mask, an insertion or deletion flips one bit and a substitution flips two.
    """

    def hash_char_occurrences(chars: Column) -> Column:
        return F.transform(
            chars, lambda c, i: F.hash(c, i - F.array_position(chars, c))
        )

    def toggle_bit(mask: Column, char_hash: Column) -> Column:
        is_in_word = (
            F.pmod(F.shiftright(char_hash, 6), len(_LETTER_MASK_COLUMNS)) == word_index
        ).cast("bigint")
        return mask.bitwiseXOR(
            F.call_function("shiftleft", is_in_word, F.pmod(char_hash, 64))
        )

    sorted_chars = F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    char_hashes = F.transform(F.array(sorted_chars), hash_char_occurrences)[0]
    return F.aggregate(char_hashes, F.lit(0).cast("bigint"), toggle_bit)
