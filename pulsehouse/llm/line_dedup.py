"""Fuzzy line deduplication: MinHash LSH generates candidate pairs and edit distance verifies them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import (
    bind_once,
    coalesce_to_empty,
    optimization_barrier,
    struct_of,
)
from pulsehouse.llm.components import connected_components, relabel
from pulsehouse.llm.corpus import join_document_results, document_key, unpack_rows
from pulsehouse.llm.line_bands import (
    POSITION_MASK,
    allowed_edits,
    bands,
    build_dense_blocks,
    char_counts_compatible,
    build_pair_blocks,
    filter_candidate_bands,
    with_char_counts,
)
from pulsehouse.llm.scratch import ScratchDirectory, stored
from pulsehouse.operators.joins import lookup_join, union_all

_CONTENT_CHAR_CLASS = r"\p{L}\p{M}\p{N}"

_SYMBOL_CHARACTERS = 7
# Below this length, the thresholded edit distance rejects a pair faster than counting n-grams does.
_LONG_LINE_THRESHOLD = 8192
_MEMBERS_PER_SALT = 256
_NUM_SALTS = 16

_BLOCK_BYTES = 14
_MIN_PASS_BYTES = 256 << 20
_LENGTH_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class _LengthBand:
    """The n-gram `width` and number of hash `seeds` for pairs whose longer line has a length in [`start`, `end`)."""

    start: int
    end: int
    width: int
    seeds: int


# Long lines share short n-grams by chance, and short lines have too few n-grams to fill the bands with one hash each.
_LENGTH_BANDS = (
    _LengthBand(0, 24, width=3, seeds=16),
    _LengthBand(24, 56, width=4, seeds=8),
    _LengthBand(56, 112, width=5, seeds=4),
    _LengthBand(112, 224, width=6, seeds=2),
    _LengthBand(224, 448, width=8, seeds=1),
    _LengthBand(448, 2**31, width=8, seeds=1),
)


@dataclass(frozen=True)
class LineMatchSettings:
    """Settings for fuzzy line matching.

    Two normalised lines match if 1 - edit distance / longer length is at least `min_similarity`, and they collide in
    one of up to `bands` MinHash bands of their character n-grams, at positions that the allowed edits can align.

    A pair with n-gram Jaccard similarity J is missed by every band with a probability of about (1 - J ** 3) ** `bands`.
    """

    bands: int = 128
    min_similarity: float = 0.85

    def allowed_edits(self, a: Column, b: Column) -> Column:
        """Return the maximum edit distance at which two lines count as similar."""
        return allowed_edits(a.length, b.length, self.min_similarity).cast("int")

    def plausible(self, a: Column, b: Column) -> Column:
        """Prefilter a pair without reading its text: the length difference is a lower bound on the edit distance."""
        return F.abs(a.length - b.length) <= self.allowed_edits(a, b)

    def similar(self, a: Column, b: Column) -> Column:
        """Check whether two lines are within the allowed edit distance.

        Edit distance takes quadratic time, so it is first computed over `symbols`, each of which encodes a word or a
        chunk of a long word. A symbol edit costs at most the symbol's length in characters, and this upper bound
        accepts most near-duplicates. An n-gram count filter then rejects long lines that are clearly dissimilar.
        """
        max_edits = self.allowed_edits(a, b)
        symbol_distance = F.call_function(
            "levenshtein",
            a.symbols,
            b.symbols,
            (max_edits / _SYMBOL_CHARACTERS).cast("int"),
        )
        char_distance = F.call_function(
            "levenshtein", a.normalised, b.normalised, max_edits
        )
        early_reject = (a.length >= _LONG_LINE_THRESHOLD) & _exceeds_ngram_bound(
            a.normalised, b.normalised, max_edits
        )
        early_accept = (a.normalised == b.normalised) | (symbol_distance >= 0)
        return (
            F.when(early_accept, True)
            .when(early_reject, False)
            .otherwise(char_distance >= 0)
        )


def deduplicate_lines(
    docs: DataFrame, matching: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Remove exact and near-duplicate lines from `text`, keeping the first occurrence in each connected component.

    Text is split on line feeds. For comparison, lines are lowercased and every run of characters other than letters,
    marks and digits is collapsed to one space. Occurrences are ordered by `doc_id` (nulls first), text hash and line
    number. Lines that normalise to an empty string, such as blank lines, are always kept. Kept lines are unchanged.

    Adds `n_lines`, the number of lines compared, and `n_removed`. A null text stays null, with both counts set to 0.
    """
    rewritten = _rewrite_texts(docs, _select_retained_lines(docs, matching))
    return unpack_rows(
        rewritten,
        text=F.col("text"),
        n_lines=F.col("n_lines"),
        n_removed=F.col("n_removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Like `deduplicate_lines`, but add no columns and drop documents whose compared lines were all removed."""
    rewritten = _rewrite_texts(docs, _select_retained_lines(docs, matching))
    return unpack_rows(
        rewritten.where(
            (F.col("n_lines") == 0) | (F.col("n_removed") < F.col("n_lines"))
        ),
        text=F.col("text"),
    )


def normalise(line: Column) -> Column:
    """Normalise a line for comparison: lowercase it, collapse runs of non-content characters to a space, and trim."""
    return F.trim(F.regexp_replace(F.lower(line), f"[^{_CONTENT_CHAR_CLASS}]+", " "))


def _exceeds_ngram_bound(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the texts differ in more n-grams than `max_edits` allows, as each edit changes at most n."""

    def tagged_ngram_hashes(text: Column, width: int, side: int) -> Column:
        def hash_ngram(chars: Column, position: Column) -> Column:
            return (
                F.shiftleft(
                    F.hash(
                        *[F.get(chars, position + offset) for offset in range(width)]
                    ),
                    1,
                )
                + side
            )

        return bind_once(
            F.split(text, ""),
            lambda chars: F.transform(
                chars, lambda _, position: hash_ngram(chars, position)
            ),
        )

    def count_shared(acc: Column, tagged_hash: Column) -> Column:
        """Accumulate the multiset intersection size. Sorting puts an n-gram's copies from `a` just before those from `b`."""
        ngram = F.shiftright(tagged_hash, 1)
        side = tagged_hash.bitwiseAND(1)
        unmatched_count = F.when(acc.gram == ngram, acc.spare).otherwise(0)
        shared_count = acc.shared + F.when(unmatched_count > 0, side).otherwise(0)
        return struct_of(
            gram=ngram, spare=unmatched_count + 1 - 2 * side, shared=shared_count
        )

    def exceeds_bound(width: int) -> Column:
        sorted_hashes = F.sort_array(
            F.concat(tagged_ngram_hashes(a, width, 0), tagged_ngram_hashes(b, width, 1))
        )
        overlap = F.aggregate(
            sorted_hashes,
            struct_of(gram=F.lit(0), spare=F.lit(0), shared=F.lit(0)),
            count_shared,
        )
        return F.greatest(F.length(a), F.length(b)) - overlap.shared > width * max_edits

    return exceeds_bound(1) | exceeds_bound(4)


def _extract_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-empty `normalised` line with a generated id (`line`) and its first occurrence (`place`)."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    occurrences = keyed_docs.select(
        "document", F.posexplode(_split_lines(F.col("text")))
    ).select(
        F.struct("document", F.col("pos").alias("number")).alias("place"),
        optimization_barrier(normalise(F.col("col"))).alias("normalised"),
    )
    distinct_lines = (
        occurrences.where(F.col("normalised") != "")
        .groupBy("normalised")
        .agg(F.min("place").alias("place"))
    )
    return distinct_lines.withColumn("line", F.monotonically_increasing_id())


def _filter_by_length_range(
    lines: DataFrame, matching: LineMatchSettings, start: int, end: int
) -> DataFrame:
    """Keep lines that could be in a similar pair whose longer line has a length in [`start`, `end`)."""
    length = F.length("normalised")
    return lines.where(
        (length >= start * matching.min_similarity - 1e-9) & (length < end)
    )


def _build_lsh_blocks(
    lines: DataFrame, matching: LineMatchSettings, length_band: _LengthBand
) -> DataFrame:
    """Compute the LSH bands of each line that could be in a pair within `length_band`.

    A line's n-gram hashes are placed on a hash ring that is split into `bands` ranges. Each band consists of the first
    few hashes at or after the start of a range, so a single sort replaces hundreds of hash functions.
    """
    length = F.col("length")

    def extract_ngrams(utf16: Column) -> Column:
        starts = F.sequence(
            F.lit(1), 2 * F.greatest(length + 3 - length_band.width, F.lit(1)), F.lit(2)
        )
        return F.transform(
            starts, lambda start: F.substring(utf16, start, 2 * length_band.width)
        )

    def hash_ngrams(utf16: Column) -> Column:
        def hash_with_seed(texts: Column, seed: int, with_positions: bool) -> Column:
            def hash_ngram(text: Column, position: Column) -> Column:
                ngram_hash = F.xxhash64(text, F.lit(seed).cast("long"))
                return ngram_hash.bitwiseAND(~POSITION_MASK).bitwiseOR(
                    position if with_positions else POSITION_MASK
                )

            return F.transform(texts, hash_ngram)

        def hash_all_seeds(texts: Column, with_positions: bool) -> Column:
            return F.concat(
                *[
                    hash_with_seed(texts, seed, with_positions)
                    for seed in range(length_band.seeds)
                ]
            )

        # Positions are valid character offsets only if every character is encoded in two bytes.
        has_positions = (F.octet_length(utf16) == 2 * (length + 2)) & (
            length < POSITION_MASK
        )
        return bind_once(
            extract_ngrams(utf16),
            lambda texts: F.when(has_positions, hash_all_seeds(texts, True)).otherwise(
                hash_all_seeds(texts, False)
            ),
        )

    df = _filter_by_length_range(
        lines, matching, length_band.start, length_band.end
    ).withColumn("length", F.length("normalised"))
    padded = F.encode(F.concat(F.lit(" "), "normalised", F.lit(" ")), "UTF-16BE")
    # Higher-order functions are interpreted. The optimization barrier keeps the sort separate so that it can use codegen.
    df = df.select(
        "line",
        "length",
        optimization_barrier(bind_once(padded, hash_ngrams)).alias("hashes"),
    )
    df = df.select("line", "length", F.sort_array("hashes").alias("ring"))
    return bands(df, matching.bands)


def _select_retained_lines(docs: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """Return the line numbers of the compared lines to retain (`kept`) for each `document` that has any."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        lines = scratch.store(_extract_distinct_lines(docs))
        clustered = _cluster_lines(lines, matching, scratch).join(
            lines.select("line", "place"), "line"
        )
        first_occurrences = clustered.groupBy("group").agg(
            F.min("place").alias("first")
        )
        duplicates = lookup_join(clustered, first_occurrences, ["group"]).where(
            F.col("place") != F.col("first")
        )
        # Aggregate each document's line numbers into 64-bit masks. Duplicates appear twice, so XOR clears their bits.
        locations = lines.select("place.*").union(duplicates.select("place.*"))
        masks = locations.groupBy(
            "document", F.expr("number - number % 64").alias("base")
        )
        masks = masks.agg(F.expr("bit_xor(shiftleft(1L, number % 64))").alias("mask"))
        line_numbers = F.expr(
            "filter(sequence(base, base + 63), number -> getbit(mask, number - base) = 1)"
        )
        return stored(
            masks.groupBy("document").agg(
                F.flatten(F.collect_list(line_numbers)).alias("kept")
            )
        )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _cluster_lines(
    lines: DataFrame, matching: LineMatchSettings, scratch: ScratchDirectory
) -> DataFrame:
    """Return the connected component (`group`) of each `line` that matches another line.

    Blocks and candidate pairs take many times more storage than the text. Only lines of similar length can match, so
    they are processed in passes by length, each about the size of the text. Only the edges and dense blocks are kept
    after a pass. Dense blocks need many small jobs, so they are buffered until they fill a pass of their own.
    """
    length = F.length("normalised")
    num_bytes = F.octet_length("normalised")
    length_bins = lines.groupBy(
        F.floor(F.log2(length) * _LENGTH_BINS_PER_DOUBLING)
    ).agg(
        F.min(length).alias("start"),
        F.sum(num_bytes).alias("text"),
        F.count("*").alias("lines"),
    )
    length_bins = length_bins.collect()
    bytes_by_bin = {
        row.start: row.text + row.lines * matching.bands * _BLOCK_BYTES
        for row in length_bins
    }
    pass_bytes = max(sum(row.text for row in length_bins), _MIN_PASS_BYTES)
    edges = []
    pending_blocks = []
    pending_bytes = 0
    passes = list(_plan_passes(bytes_by_bin, pass_bytes))
    for length_bands in passes:
        pass_lines = _filter_by_length_range(
            lines, matching, length_bands[0].start, length_bands[-1].end
        ).drop("place")
        with ScratchDirectory(lines.sparkSession) as pass_scratch:
            with ScratchDirectory(lines.sparkSession) as block_scratch:
                candidate_bands = [
                    filter_candidate_bands(
                        _build_lsh_blocks(lines, matching, length_band),
                        matching.min_similarity,
                    )
                    for length_band in length_bands
                ]
                members = union_all(map(block_scratch.store, candidate_bands))
                pair_blocks = block_scratch.store(
                    build_pair_blocks(members, pass_lines, matching.min_similarity)
                )
                candidates = pass_scratch.store(
                    _build_candidates(pass_lines, pair_blocks)
                )
                if num_dense_rows := build_dense_blocks(members).count():
                    pending_blocks.append(
                        scratch.store(
                            _collect_blocks_by_line(build_dense_blocks(members))
                        )
                    )
                    pending_bytes += num_dense_rows * _BLOCK_BYTES
            edges.append(
                scratch.store(
                    _confirmed(
                        _build_two_line_pairs(candidates),
                        candidates,
                        matching,
                        pass_bytes,
                        pass_scratch,
                    )
                )
            )
        if pending_blocks and (
            pending_bytes >= pass_bytes / 2 or length_bands is passes[-1]
        ):
            with ScratchDirectory(lines.sparkSession) as pass_scratch:
                members = union_all(pending_blocks).select(
                    "line", F.explode("blocks").alias("block")
                )
                candidates = pass_scratch.store(
                    with_char_counts(_build_candidates(lines.drop("place"), members))
                )
                edges.append(
                    scratch.store(
                        _find_similar_pairs(
                            candidates, matching, pass_bytes, pass_scratch
                        )
                    )
                )
            pending_blocks, pending_bytes = [], 0
    return connected_components(union_all(edges), scratch).toDF("line", "group")


def _plan_passes(loads: dict[int, int], pass_bytes: int) -> Iterator[list[_LengthBand]]:
    """Split and batch the length bands, in order, into passes of about `pass_bytes`.

    `loads` maps the minimum line length of each length bin to the bin's estimated size in bytes.
    """
    batch, batch_bytes = [], 0
    for length_band in _LENGTH_BANDS:
        for sub_band, sub_band_bytes in _split_length_band(
            length_band, loads, pass_bytes
        ):
            if (
                batch_bytes
                and sub_band_bytes
                and batch_bytes + sub_band_bytes > pass_bytes
            ):
                yield batch
                batch, batch_bytes = [], 0
            batch.append(sub_band)
            batch_bytes += sub_band_bytes
    yield batch


def _split_length_band(
    length_band: _LengthBand, loads: dict[int, int], pass_bytes: int
) -> Iterator[tuple[_LengthBand, int]]:
    """Split a length band into the fewest similarly sized ranges that fit `pass_bytes`, yielding each with its size."""
    bytes_by_bin = {
        start: bin_bytes
        for start, bin_bytes in sorted(loads.items())
        if length_band.start <= start < length_band.end
    }
    total_bytes = sum(bytes_by_bin.values())
    start, range_bytes = length_band.start, 0
    for length, bin_bytes in bytes_by_bin.items():
        if range_bytes >= total_bytes / math.ceil(total_bytes / pass_bytes):
            yield replace(length_band, start=start, end=length), range_bytes
            start, range_bytes = length, 0
        range_bytes += bin_bytes
    yield replace(length_band, start=start), range_bytes


def _collect_blocks_by_line(shared: DataFrame) -> DataFrame:
    return (
        shared.repartition("line")
        .groupBy("line")
        .agg(F.collect_set("block").alias("blocks"))
    )


def _build_candidates(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """Return lines that share a block with another line, with their `blocks` and the columns for the similarity check."""

    def encode_symbol(token: Column) -> Column:
        return F.hex(0x1000 + F.pmod(F.hash(token), 0xC000))

    tokens = F.regexp_extract_all(
        "normalised", F.lit(f"[^ ]{{0,{_SYMBOL_CHARACTERS - 1}}}."), 0
    )
    symbols = F.decode(
        F.unhex(F.array_join(F.transform(tokens, encode_symbol), "")), "UTF-16BE"
    )
    return lines.join(_collect_blocks_by_line(shared), "line").withColumns(
        {"length": F.length("normalised"), "symbols": symbols}
    )


def _build_two_line_pairs(candidates: DataFrame) -> DataFrame:
    """Convert blocks of two lines into candidate pairs (`a`, `b`)."""
    members = candidates.select(F.explode("blocks").alias("block"), "line")
    pair_sides = struct_of(line=F.min("line")).alias("a"), struct_of(
        line=F.max("line")
    ).alias("b")
    return members.groupBy("block").agg(*pair_sides)


def _find_similar_pairs(
    candidates: DataFrame,
    matching: LineMatchSettings,
    pass_bytes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return edges (`a`, `b`) between line ids that connect each group of similar candidates.

    A block may contain thousands of variants of one line. To avoid comparing all pairs, each line is compared first
    with the most frequent leader (lowest line id) of its blocks, then with the leaders outside its group, and finally
    with all other members outside its group. The resulting groups are the same as with an all-pairs comparison.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _confirmed(
            pairs.where(_open(matching)), candidates, matching, pass_bytes, scratch
        )

    members = candidates.select(
        F.explode("blocks").alias("block"),
        "line",
        "length",
        F.col("line").alias("group"),
    )
    leader_counts = (
        _pair_with_block_leader(members)
        .where(_open(matching))
        .groupBy("a", "b")
        .count()
    )
    top_leader_pairs = leader_counts.groupBy("b").agg(
        F.min(F.struct(-F.col("count"), "a")).a.alias("a")
    )
    initial_components = connected_components(verify_pairs(top_leader_pairs), scratch)
    members = _filter_multi_group_blocks(
        relabel(members, "group", initial_components), scratch
    )
    if members.isEmpty():
        return initial_components.toDF("a", "b")

    component_edges = relabel(
        relabel(
            verify_pairs(_pair_with_block_leader(members)), "a", initial_components
        ),
        "b",
        initial_components,
    )
    merged_components = connected_components(component_edges, scratch)
    members = _filter_multi_group_blocks(
        relabel(members.drop("size", "largest"), "group", merged_components), scratch
    )
    remaining_edges = _build_cross_group_pairs(members, scratch, candidates, matching)
    remaining_edges = remaining_edges.select(
        F.col("a.line").alias("a"), F.col("b.line").alias("b")
    )
    return union_all(
        [
            initial_components.toDF("a", "b"),
            merged_components.toDF("a", "b"),
            remaining_edges,
        ]
    )


def _pair_side_struct(name: str, *extra_cols: str) -> Column:
    return F.struct("line", "length", "group", *extra_cols).alias(name)


def _open(matching: LineMatchSettings) -> Column:
    """Check whether `a` and `b` are in different groups and pass the length prefilter."""
    a, b = F.col("a"), F.col("b")
    return (a.group != b.group) & matching.plausible(a, b)


def _pair_with_block_leader(members: DataFrame) -> DataFrame:
    """Pair each member `b` with its block's leader `a`, the member with the lowest line id."""
    leader_aggs = [
        F.min_by(name, "line").alias(name) for name in ("line", "length", "group")
    ]
    leaders = (
        members.groupBy("block")
        .agg(*leader_aggs)
        .select("block", _pair_side_struct("a"))
    )
    return lookup_join(
        members.select("block", _pair_side_struct("b")), leaders, ["block"], "inner"
    )


def _filter_multi_group_blocks(
    members: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Keep members of blocks that span multiple groups, adding each block's `size` and `largest` group."""
    block_stats = (
        members.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(
            F.sum("count").alias("size"),
            F.max_by("group", "count").alias("largest"),
            F.count("*").alias("n"),
        )
    )
    return scratch.store(
        lookup_join(
            members, block_stats.where(F.col("n") > 1).drop("n"), ["block"], "inner"
        )
    )


def _build_cross_group_pairs(
    members: DataFrame,
    scratch: ScratchDirectory,
    texts: DataFrame | None = None,
    matching: LineMatchSettings = LineMatchSettings(),
) -> DataFrame:
    """Return the distinct pairs (`a`, `b`) from different groups that share a block from `_filter_multi_group_blocks`.

    Lines with a common passage share dozens of blocks. They are therefore bucketed into cells by their most frequent
    block leader, and the self-join on blocks runs over cells instead of lines. A block's largest group gets its own
    cells, which are never paired with each other.

    If `texts` is given, only similar pairs are returned. Each text is then shuffled per cell pair, not per line pair.
    """
    members_with_leader = lookup_join(
        members,
        members.groupBy("block").agg(F.min("line").alias("leader")),
        ["block"],
        "inner",
    )
    core_group = F.max(F.when(F.col("group") == F.col("largest"), F.col("group")))
    cell_key = F.struct(
        F.ifnull(core_group, F.lit(-1)).alias("core"),
        F.mode("leader", True).alias("leader"),
    )
    lines = members_with_leader.groupBy("line", "length", "group").agg(
        cell_key.alias("cell"), F.collect_list("block").alias("blocks")
    )
    a = F.col("a")
    b = F.col("b")
    extra_cols = []
    pair_filter = F.arrays_overlap("blocks", "hosted")
    if texts is not None:
        extra_cols = ["normalised", "symbols", "letters"]
        lines = lines.join(texts.select("line", *extra_cols), "line")
        char_count_filter = char_counts_compatible(
            a.letters, b.letters, a.length - b.length, matching.allowed_edits(a, b)
        )
        pair_filter = (
            matching.plausible(a, b)
            & char_count_filter
            & pair_filter
            & matching.similar(a, b)
        )
    lines = scratch.store(lines)

    left_cell = F.col("cell")
    right_cell = F.col("other")
    block_cells = lines.select(F.explode("blocks").alias("block"), left_cell).distinct()
    cell_pairs = block_cells.join(block_cells.toDF("block", "other"), "block").select(
        left_cell, right_cell
    )
    cell_pairs = cell_pairs.where(
        (left_cell <= right_cell)
        & ((left_cell.core < 0) | (left_cell.core != right_cell.core))
    ).distinct()
    # The left side is replicated once per salt, so only cells that are too large for one task get multiple salts.
    num_salts = F.least(
        F.ceil(F.count("*") / _MEMBERS_PER_SALT), F.lit(_NUM_SALTS)
    ).cast("int")
    salt_counts = lines.groupBy(left_cell.alias("other")).agg(num_salts.alias("salts"))
    left = lookup_join(cell_pairs, salt_counts, ["other"]).join(lines, "cell")
    salt = F.expr("explode(sequence(0, salts - 1)) AS salt")
    left = left.select(
        left_cell, right_cell, salt, _pair_side_struct("a", *extra_cols), "blocks"
    )
    right = lookup_join(
        lines.withColumnsRenamed({"cell": "other", "blocks": "hosted"}),
        salt_counts,
        ["other"],
    )
    right = right.select(
        right_cell,
        F.pmod(F.hash("line"), F.col("salts")).alias("salt"),
        _pair_side_struct("b", *extra_cols),
        "hosted",
    )
    is_unique_cross_group = F.expr(
        "a.group != b.group AND (cell != other OR a.line < b.line)"
    )
    return (
        left.join(right, ["other", "salt"])
        .where(is_unique_cross_group & pair_filter)
        .select("a", "b")
    )


def _confirmed(
    pairs: DataFrame,
    candidates: DataFrame,
    matching: LineMatchSettings,
    pass_bytes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the line ids (`a`, `b`) of pairs with similar texts. A pair that shares several blocks is checked once."""
    pairs = pairs.select(
        F.least("a.line", "b.line").alias("a"),
        F.greatest("a.line", "b.line").alias("b"),
    ).distinct()
    # Materializing the pairs releases the upstream shuffle data before any text is shuffled.
    pairs = scratch.store(pairs)
    text_struct = F.struct("length", "normalised", "symbols")

    def filter_similar(batch: DataFrame) -> DataFrame:
        for side in "ab":
            batch = batch.join(
                candidates.select(
                    F.col("line").alias(side), text_struct.alias(f"text_{side}")
                ),
                side,
            )
        return batch.where(matching.similar(F.col("text_a"), F.col("text_b"))).select(
            "a", "b"
        )

    # Batch to limit shuffle size: each pair shuffles a text and its symbols, and pairs can far outnumber lines.
    (mean_length,) = candidates.agg(F.zeroifnull(F.avg("length"))).first()
    num_batches = math.ceil(pairs.count() * 1.5 * mean_length / pass_bytes)
    if num_batches <= 1:
        return filter_similar(pairs)
    batch_id = F.pmod(F.xxhash64("a", "b"), num_batches)
    return union_all(
        scratch.store(filter_similar(pairs.where(batch_id == i)))
        for i in range(num_batches)
    )


def _rewrite_texts(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    lines = F.col("lines")
    df = join_document_results(docs, retained_lines).withColumn(
        "kept", coalesce_to_empty(F.col("kept"))
    )
    df = df.withColumn("lines", _split_lines(F.ifnull("row.text", F.lit(""))))
    other_line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "kept")
    df = df.withColumn(
        "exempt",
        optimization_barrier(
            F.filter(
                other_line_numbers,
                lambda i: ~lines[i].rlike(f"[{_CONTENT_CHAR_CLASS}]"),
            )
        ),
    )
    output_lines = F.transform(
        F.sort_array(F.concat("kept", "exempt")), lambda i: lines[i]
    )
    num_compared = (F.size(lines) - F.size("exempt")).cast("long")
    text = F.when(F.col("row.text").isNotNull(), F.array_join(output_lines, "\n"))
    num_removed = num_compared - F.size("kept")
    return df.select(
        "row",
        text.alias("text"),
        num_compared.alias("n_lines"),
        num_removed.alias("n_removed"),
    )
