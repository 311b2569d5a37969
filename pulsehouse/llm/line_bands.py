"""MinHash banding and candidate blocking for near-duplicate lines.

A line has over a hundred bands, few of which it shares with other lines. Each band records the positions of its
n-grams in the line. The allowed edit distance bounds both how far an n-gram can shift and how much the character
counts can differ, which separates candidate matches from the many lines that share common n-grams by chance. Both
filters are applied as join conditions, so rejected pairs are never materialised.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import optimization_barrier

# The low bits of an n-gram's hash store its position in the line. All of them are set if the position is unknown.
POSITION_MASK = 0xFFFF

_FIELD_BITS = POSITION_MASK.bit_length()
_HASHES_PER_BAND = 3
_DENSE_BAND_THRESHOLD = 8

_NUM_CHAR_CLASSES = 32
_CLASSES_PER_LONG = 4
_CHAR_COUNT_COLUMNS = [
    f"letters_{i}" for i in range(_NUM_CHAR_CLASSES // _CLASSES_PER_LONG)
]
# Longer lines in the same language have character counts too similar to be a useful filter.
_MAX_CHAR_COUNT_LINE_LENGTH = 512


def bands(hash_rings: DataFrame, num_bands: int) -> DataFrame:
    """Split each line's sorted hash `ring` into up to `num_bands` rows of `band`, `line` and `spot`.

    The input needs `line`, `length` and `ring` columns. `spot` bit-packs the line length and the positions of the
    band's n-grams. A repeated n-gram has an unknown position, which matches any other.
    """
    ring, ring_index = F.col("ring"), F.col("at")

    def is_same_hash(value: Column, other_index: Column) -> Column:
        return value.bitwiseOR(POSITION_MASK).eqNullSafe(
            F.get(ring, other_index).bitwiseOR(POSITION_MASK)
        )

    def get_bucket(value: Column) -> Column:
        return F.shiftright(F.shiftright(value, 32) * num_bands, 32)

    # Keep at most two copies of each hash, so the next distinct n-gram is one or two elements away.
    df = hash_rings.withColumn(
        "ring",
        optimization_barrier(
            F.filter(ring, lambda value, i: ~is_same_hash(value, i - 2))
        ),
    )
    df = df.select("*", F.posexplode(ring).alias("at", "gram"))
    gram = F.col("gram")
    hash_columns = [f"hash_{i}" for i in range(_HASHES_PER_BAND)]
    df = df.where(~get_bucket(gram).eqNullSafe(get_bucket(F.get(ring, ring_index - 1))))
    df = df.withColumn("spot", F.least("length", F.lit(POSITION_MASK)).cast("long"))
    for name in hash_columns:
        df = df.withColumn("repeated", is_same_hash(gram, ring_index + 1).cast("int"))
        position = gram.bitwiseOR(-F.col("repeated")).bitwiseAND(POSITION_MASK)
        next_index = F.when(
            ring_index + F.col("repeated") + 1 < F.size(ring),
            ring_index + F.col("repeated") + 1,
        ).otherwise(0)
        packed_positions = F.shiftleft("spot", _FIELD_BITS).bitwiseOR(position)
        df = df.withColumns(
            {
                name: gram.bitwiseOR(POSITION_MASK),
                "spot": packed_positions,
                "at": next_index,
            }
        )
        df = df.withColumn("gram", F.get(ring, ring_index))
    band = F.shiftrightunsigned(F.xxhash64(*hash_columns), _FIELD_BITS)
    return df.select(
        band.alias("band"), "line", F.coalesce("spot", F.lit(0)).alias("spot")
    )


def filter_candidate_bands(band_rows: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the rows of `bands` that share a band with another line at compatible positions, and add `crowd`.

    A band is dense if so many of its lines are candidate matches that enumerating the pairs is not worth the cost.
    `crowd` is a block ID shared by all dense bands that contain the same lines. It is null for other bands.
    """
    a, b = F.col("spot"), F.col("other_spot")
    is_candidate = (F.col("line") != F.col("other")) & _positions_compatible(
        a, b, min_similarity
    )
    other_rows = band_rows.toDF("other_band", "other", "other_spot").hint("merge")
    band_rows = band_rows.join(
        other_rows, (F.col("band") == F.col("other_band")) & is_candidate, "left_semi"
    )

    ordered_window = Window.partitionBy("band").orderBy("length", "line")
    band_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_rows = band_rows.withColumn("length", _unpack_length(a)).withColumn(
        "other_spot", F.lag(a).over(ordered_window)
    )
    num_adjacent_matches = F.count_if(
        b.isNotNull() & _positions_compatible(a, b, min_similarity)
    ).over(band_window)
    line_set_hash = F.bit_xor(F.xxhash64("line")).over(band_window)
    block_id = F.when(
        num_adjacent_matches
        > _DENSE_BAND_THRESHOLD + F.count("*").over(band_window) / 4,
        line_set_hash,
    )
    return band_rows.select("band", "line", "spot", block_id.alias("crowd"))


def build_dense_blocks(candidates: DataFrame) -> DataFrame:
    """Return `line` and `block` for the rows of `filter_candidate_bands` that belong to dense bands."""
    return candidates.where(F.col("crowd").isNotNull()).select(
        "line", F.col("crowd").alias("block")
    )


def build_pair_blocks(
    candidates: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return `line` and `block`, with one block per candidate pair from the non-dense bands.

    A pair is kept only if its n-gram positions and its character counts, computed from `lines`, are compatible.
    """
    candidates = candidates.where(F.col("crowd").isNull())
    char_counts = with_char_counts(
        lines.join(candidates.select("line").distinct(), "line", "left_semi")
    )
    candidates = candidates.join(char_counts.hint("shuffle_hash"), "line").select(
        "band", F.struct("line", "spot", "letters")
    )
    a, b = F.col("a"), F.col("b")
    lengths = _unpack_length(a.spot), _unpack_length(b.spot)
    counts_compatible = char_counts_compatible(
        a.letters,
        b.letters,
        lengths[0] - lengths[1],
        allowed_edits(*lengths, min_similarity),
    )
    pairs = candidates.toDF("band", "a").join(candidates.toDF("band", "b"), "band")
    pairs = pairs.where(
        (a.line < b.line)
        & _positions_compatible(a.spot, b.spot, min_similarity)
        & counts_compatible
    )
    pairs = pairs.select(a.line.alias("a"), b.line.alias("b")).distinct()
    return pairs.select(
        F.explode(F.array(a, b)).alias("line"), F.xxhash64(a, b).alias("block")
    )


def allowed_edits(length_a: Column, length_b: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance at which lines of these lengths still meet `min_similarity`."""
    return F.floor(F.greatest(length_a, length_b) * (1 - min_similarity) + 1e-9)


def with_char_counts(lines: DataFrame) -> DataFrame:
    """Add `letters`, the packed counts of 32 character classes in the `normalised` text, or null for long lines.

    Each count is encoded as a 16-bit Johnson counter, so incrementing or decrementing it flips exactly one bit.
    """
    is_short = F.length("normalised") < _MAX_CHAR_COUNT_LINE_LENGTH
    characters = F.split(F.when(is_short, F.col("normalised")).otherwise(""), "")
    classes = F.transform(
        characters,
        lambda char: F.coalesce(F.ascii(char), F.lit(0)).bitwiseAND(
            _NUM_CHAR_CLASSES - 1
        ),
    )
    df = lines.withColumn(
        "classes",
        optimization_barrier(
            F.concat(classes, F.sequence(F.lit(0), F.lit(_NUM_CHAR_CLASSES)))
        ),
    )
    df = df.withColumn("classes", optimization_barrier(F.sort_array("classes")))
    starts = F.array(
        *[
            F.array_position("classes", class_index)
            for class_index in range(_NUM_CHAR_CLASSES + 1)
        ]
    )
    df = df.withColumn("starts", optimization_barrier(starts))

    def pack_counts(first_class: Column) -> Column:
        def append_count(acc: Column, class_index: Column) -> Column:
            count = F.get("starts", class_index + 1) - F.get("starts", class_index) - 1
            encoded = F.call_function(
                "shiftright", F.lit(0xFFFF0000), (count % 32).cast("int")
            )
            return F.shiftleft(acc, 16).bitwiseOR(encoded.bitwiseAND(0xFFFF))

        return F.aggregate(
            F.sequence(first_class, first_class + _CLASSES_PER_LONG - 1),
            F.lit(0).cast("long"),
            append_count,
        )

    packed_counts = [
        pack_counts(F.lit(i * _CLASSES_PER_LONG))
        for i in range(len(_CHAR_COUNT_COLUMNS))
    ]
    char_counts = F.struct(
        *[
            F.coalesce(value, F.lit(0)).alias(name)
            for value, name in zip(packed_counts, _CHAR_COUNT_COLUMNS)
        ]
    )
    return df.select(
        *lines.columns,
        optimization_barrier(F.when(is_short, char_counts)).alias("letters"),
    )


def char_counts_compatible(
    a: Column, b: Column, length_diff: Column, max_edits: Column
) -> Column:
    """Check whether two lines' character counts (`letters`) are consistent with at most `max_edits` edits.

    Each edit adds at most one character and removes at most one.
    """
    distance = sum(
        (F.bit_count(a[name].bitwiseXOR(b[name])) for name in _CHAR_COUNT_COLUMNS),
        F.abs(length_diff),
    )
    return F.coalesce(distance <= 2 * max_edits, F.lit(True))


def _unpack_length(packed_positions: Column) -> Column:
    return F.shiftrightunsigned(packed_positions, _HASHES_PER_BAND * _FIELD_BITS)


def _positions_compatible(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether the n-gram positions in two `spot` values are consistent with the allowed edit distance.

    Shifting an n-gram by k positions takes at least k edits before it, and the edits after it must account for the
    remaining difference in length.
    """
    length_diff = _unpack_length(a) - _unpack_length(b)

    def compute_min_edits(field_index: int) -> Column:
        pos_a, pos_b = (
            F.shiftright(packed, field_index * _FIELD_BITS).bitwiseAND(POSITION_MASK)
            for packed in (a, b)
        )
        both_known = (pos_a != POSITION_MASK) & (pos_b != POSITION_MASK)
        return F.abs(F.shiftleft(pos_a - pos_b, 1) - length_diff) * both_known.cast(
            "long"
        )

    lower_bound = F.greatest(
        F.abs(length_diff), *map(compute_min_edits, range(_HASHES_PER_BAND))
    )
    return lower_bound <= allowed_edits(
        _unpack_length(a), _unpack_length(b), min_similarity
    )
