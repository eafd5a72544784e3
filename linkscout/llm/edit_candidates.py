"""Generate candidate pairs for an edit-similarity self-join using the pigeonhole principle.

An edit changes at most one segment of the longer text, so with k edits at least n - k of its n
segments appear in the shorter text near their original position (Li et al., "Pass-Join", 2011).
A stronger condition also holds. Scanning left to right, the number of segments minus the number of
edits reaches n - k. Each segment that raises this difference to a new maximum is unchanged, follows
a segment with at most one edit, and has no more edits than segments on either side of it. Counting
only these segments gives no false negatives and few false positives.

Segments are joined to substrings by content, so shuffle size is linear in the character count.
Only the comparisons within a join key, a few integer operations each, are quadratic in the number
of texts of similar length that share a segment at a similar position. Texts that allow a single
edit would have the shortest segments, so they are matched on single-character deletions instead.

The join runs in batches (waves) to limit disk usage, but planning each wave costs the Spark
application memory. When the segments of a zone (a range of character positions) fit in a few tasks,
the zone is shuffled as one slice per text and exploded into substrings after the shuffle. This
needs a third as many waves as shuffling one row per character.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    expr,
    floor,
    length,
    lit,
    sequence,
    substring,
    transform,
)

from linkscout.functions.columns import evaluate_once
from linkscout.llm.corpus import self_contained, staged
from linkscout.operators.skew import (
    get_hub_degree_threshold,
    with_join_hint,
    estimate_task_count,
    tile_rows,
    tiled_join,
)
from linkscout.scratch import new_table_path

_EXTRA_SEGMENTS = 2

# Maximum ratio between text lengths in a band, and the number of zones its texts are split into.
_BAND_RATIO, _ZONES = 1.1, 10

# Target wave count and minimum wave size in tasks. One row per character takes a lot of space, so
# only about one wave is on disk at a time.
_WAVES, _MIN_WAVE_TASKS = 40, 8

# Maximum bucket size in tiles, and maximum buckets per zone. A bucket (``lot``) is the subset of a
# zone's segments that one task holds in memory. A zone's slices are replicated to all its buckets,
# so zones that need more buckets are joined by key instead.
_TILES_PER_LOT, _MAX_LOTS = 2, 4

# Approximate number of slice characters equal in size to one shuffled segment or substring row.
_CHARS_PER_ROW = 10

# Target segments per salt value (``share``) of a skewed key, in tile sides, and the expected number
# of sampled rows per full salt value, which sets the sampling rate for skew detection.
_SIDES_PER_SHARE, _SIGHTINGS_PER_SHARE = 4, 30

# A text is repetitive if its ``octets`` array has more than this many duplicates.
_LOW_REPEAT_THRESHOLD = 10


class _PositionRange(NamedTuple):
    """Positions ``start`` to ``end`` in the texts of one length ``band``.

    ``chars`` is the total character count in the range, ``segments`` the estimated number of
    segments joined against it, and ``lots`` the number of buckets per zone.
    """

    band: int
    shortest: int
    longest: int
    width: int
    zone_width: int
    start: int
    end: int
    last_partner_band: int
    chars: int
    segments: int
    lots: int

    @property
    def all_lots(self) -> int:
        return math.ceil((self.end + 1 - self.start) / self.zone_width) * self.lots


_PieceExtractor = Callable[[DataFrame, list[_PositionRange]], DataFrame]


def max_allowed_edits(max_length: Column, threshold: float) -> Column:
    """Return the largest edit count for which 1 - edits / ``max_length`` >= ``threshold``."""
    return floor(F.round(max_length * (1 - threshold), 6)).cast("int")


@self_contained
def candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return (``node``, ``other``) candidates, including every similar pair with different roots.

    Args:
        texts: distinct ``text`` values, each with its ``size`` in characters, an integer
            ``node`` ID and the ``root`` of its known group. Read twice.
        threshold: minimum value of 1 - edit distance / length of the longer text. Must be positive.
    """
    texts = texts.withColumn("edits", max_allowed_edits(col("size"), threshold))
    single_edit_pairs = _find_single_edit_pairs(texts)
    packed = staged(_pack_texts(texts), compression="zstd", partition_by="band")
    zones = _compute_zones(packed)
    if not zones:
        return single_edit_pairs
    skewed_keys, skewed_bands = _find_skewed_keys(packed, zones)
    table_path = new_table_path(texts.sparkSession)
    for wave, use_slices in _plan_waves(zones, skewed_bands, tile_rows(texts)):
        matches = (
            _join_by_bucket(packed, wave)
            if use_slices
            else _join_by_key(packed, wave, skewed_keys)
        )
        segment_counts = staged(_count_shared_segments(matches), into=table_path)
    counts_by_pair = segment_counts.groupBy("node", "other", "needed")
    candidates = counts_by_pair.agg(F.sum("shared").alias("shared")).filter(
        "shared >= needed"
    )
    return single_edit_pairs.union(candidates.select("node", "other"))


def _band(length_sql: str) -> str:
    return f"int(log({_BAND_RATIO}D, greatest({length_sql}, 1)))"


def _find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Pair texts that allow at most one edit and match after deleting up to one character each."""
    # The last position is past the end of the text, so it yields the text unchanged.
    deletion_sql = "concat(left(text, at), substring(text, at + 2))"
    keys = staged(
        texts.filter("edits <= 1")
        .selectExpr("*", "explode(sequence(if(edits = 1, 0, size), size)) AS at")
        .selectExpr("node", "root", f"xxhash64({deletion_sql}) AS key")
    )
    pairs = tiled_join(keys, keys.toDF("other", "other_root", "key"), ["key"])
    return (
        pairs.filter("node > other AND root != other_root")
        .select("node", "other")
        .distinct()
    )


def _pack_texts(texts: DataFrame) -> DataFrame:
    """Assign each text a length ``band`` and pack it into ``octets``, an array of 64-bit integers.

    Each integer holds the low bytes of eight code points. Characters with the same low byte compare
    equal, which can only reduce the edit distance. The first and last integers are space padding.
    """
    utf32_bytes_sql = "decode(encode(text, 'UTF-32'), 'ISO-8859-1')"
    low_bytes_sql = f"regexp_replace({utf32_bytes_sql}, '(?s)...(.)', '$1')"
    latin1_sql = rf"if(text RLIKE r'[^\x00-\xff]', {low_bytes_sql}, text)"
    padded = expr(f"encode(concat(space(8), {latin1_sql}, space(16)), 'ISO-8859-1')")

    def pack_bytes(data: Column) -> Column:
        def read_int64(position: Column) -> Column:
            return conv(F.hex(substring(data, position, 8)), 16, -10).cast("bigint")

        return transform(sequence(lit(1), length(data) - 7, lit(8)), read_int64)

    return (
        texts.select(
            "node",
            "root",
            "size",
            "edits",
            evaluate_once(padded, pack_bytes).alias("octets"),
        )
        .selectExpr(
            "*",
            f"size(octets) - size(array_distinct(octets)) > {_LOW_REPEAT_THRESHOLD} AS repetitive",
            f"{_band('size')} AS band",
        )
        .hint("rebalance", "band")
    )


def _compute_zones(texts: DataFrame) -> list[_PositionRange]:
    """Return the zones in which segments can match, ordered by band and position."""
    # Safe to collect: n distinct lengths require at least n * n / 2 characters of input.
    length_counts = sorted(
        texts.groupBy("size", "edits", "band").agg(count("*").alias("n")).collect()
    )
    segmented_lengths = [row for row in length_counts if row.edits > 1]
    rows_per_bucket = _TILES_PER_LOT * tile_rows(texts)

    zones = []
    for band, group in groupby(length_counts, lambda row: row.band):
        band_lengths = list(group)
        shortest, longest = band_lengths[0].size, band_lengths[-1].size
        partner_lengths = [
            row
            for row in segmented_lengths
            if shortest <= row.size <= longest + row.edits
        ]
        if not partner_lengths:
            continue
        width = max(
            min(row.size // (row.edits + _EXTRA_SEGMENTS) for row in partner_lengths), 1
        )
        zone_width = math.ceil(longest / _ZONES)
        num_segments = math.ceil(
            sum(row.n * (zone_width + row.edits / 2) for row in partner_lengths) / width
        )
        for start in range(0, longest - width + 1, zone_width):
            num_chars = sum(
                row.n * min(max(row.size - start, 0), zone_width)
                for row in band_lengths
            )
            layout = width, zone_width, start, start + zone_width - 1
            workload = (
                num_chars,
                num_segments,
                math.ceil(num_segments / rows_per_bucket),
            )
            zones.append(
                _PositionRange(
                    band,
                    shortest,
                    longest,
                    *layout,
                    partner_lengths[-1].band,
                    *workload,
                )
            )
    return zones


def _plan_waves(
    zones: list[_PositionRange], skewed_bands: set[int], rows_per_task: int
) -> list[tuple[list[_PositionRange], bool]]:
    """Batch ``zones`` into waves of similar shuffle size, as (wave, use_slices) tuples."""

    def can_slice(zone: _PositionRange) -> bool:
        return zone.lots <= _MAX_LOTS and zone.band not in skewed_bands

    total_chars = sum(zone.chars for zone in zones)
    total_segments = sum(zone.segments for zone in zones)
    capacity = (total_chars + total_segments) * max(
        1 / _WAVES, _MIN_WAVE_TASKS * rows_per_task / total_chars
    )

    waves = []
    for use_slices, group in groupby(sorted(zones, key=can_slice), can_slice):
        wave, wave_rows = [], math.inf
        for zone in group:
            zone_rows = zone.segments + zone.chars * (
                zone.lots / _CHARS_PER_ROW if use_slices else 1
            )
            if wave_rows + zone_rows / 2 > capacity:
                wave, wave_rows = [], 0
                waves.append((wave, use_slices))
            elif wave[-1].band == zone.band:
                previous = wave.pop()
                zone = zone._replace(
                    start=previous.start,
                    chars=previous.chars + zone.chars,
                    segments=previous.segments + zone.segments,
                )
            wave.append(zone)
            wave_rows += zone_rows
    return waves


def _find_skewed_keys(
    texts: DataFrame, zones: list[_PositionRange]
) -> tuple[DataFrame | None, set[int]]:
    """Return a lookup table of salt counts (``shares``) by skewed ``key``, and the affected bands.

    The table is None if no key is skewed. Counts are estimated from a sample, which affects the
    partition balance of the join but never its result.
    """
    rows_per_salt = _SIDES_PER_SHARE * get_hub_degree_threshold(texts)
    sample_modulus = max(rows_per_salt // _SIGHTINGS_PER_SHARE, 1)
    full_ranges = [zone._replace(end=zone.longest) for zone in zones if zone.start == 0]
    sample = _extract_keyed_pieces(
        texts.filter(f"pmod(xxhash64(node), {sample_modulus}) = 0"),
        full_ranges,
        _extract_segments,
    )
    salt_counts = sample.groupBy("key").agg(
        expr(f"ceil(count(*) * {sample_modulus} / {rows_per_salt}) AS shares"),
        expr("min(band) AS band"),
    )
    skewed_keys = staged(salt_counts.filter("shares > 1"))
    band_counts = dict(skewed_keys.groupBy("band").count().collect())
    return (
        with_join_hint(skewed_keys.drop("band"), sum(band_counts.values()))
        if band_counts
        else None
    ), set(band_counts)


def _estimate_wave_tasks(texts: DataFrame, wave: list[_PositionRange]) -> int:
    cores = texts.sparkSession.sparkContext.defaultParallelism
    estimated_rows = sum(max(pos_range.chars, pos_range.segments) for pos_range in wave)
    return cores * math.ceil(estimate_task_count(texts, estimated_rows) / cores)


def _join_by_key(
    texts: DataFrame, wave: list[_PositionRange], skewed_keys: DataFrame | None
) -> DataFrame:
    """Join segments (``a``) to substrings (``b``), partitioning by key and salting skewed keys."""

    def partition_by_key(extractor: _PieceExtractor, salt_sql: str) -> DataFrame:
        pieces = _extract_keyed_pieces(texts, wave, extractor)
        if skewed_keys is not None:
            salted = pieces.join(skewed_keys, "key", "left").fillna(1, "shares")
            salted = salted.selectExpr(*pieces.columns, f"{salt_sql} AS share")
            pieces = salted.withColumn("key", expr("key + shiftleft(share, 32)")).drop(
                "share"
            )
        return pieces.repartition(_estimate_wave_tasks(texts, wave), "key")

    segments = partition_by_key(_extract_segments, "pmod(xxhash64(node), shares)")
    substrings = partition_by_key(
        _extract_substrings, "explode(sequence(0L, shares - 1))"
    )
    return segments.alias("a").hint("shuffle_hash").join(substrings.alias("b"), "key")


def _join_by_bucket(texts: DataFrame, wave: list[_PositionRange]) -> DataFrame:
    """Join segments (``a``) to substrings (``b``) on key, partitioning by bucket (``lot``).

    Segments are shuffled as rows. Substrings are shuffled as slices and exploded afterwards.
    """
    num_partitions = min(
        _estimate_wave_tasks(texts, wave), sum(pos_range.all_lots for pos_range in wave)
    )
    plain, repetitive = _split_plain_and_repetitive(texts, wave)
    # Repeated substrings must be merged first, so they are shuffled as single-position slices with
    # a precomputed context and key.
    merged_repeats = _merged(_extract_substrings(repetitive, wave)).selectExpr(
        "*", "at AS low", "at AS high"
    )
    context, key = _context_and_key_columns("at - (low & -8)", "zone")
    substrings = (
        _extract_slices(plain, wave)
        .unionByName(merged_repeats.drop("at"), allowMissingColumns=True)
        .withColumn("lot", expr("explode(sequence(lot, lot + lots - 1))"))
        .repartitionById(num_partitions, "lot")
        .selectExpr("*", "explode(sequence(low, high)) AS at")
        .withColumns(
            {"context": coalesce("context", context), "key": coalesce("key", key)}
        )
        .drop("width")
    )
    segments = (
        _extract_keyed_pieces(texts, wave, _extract_segments)
        .withColumn("lot", expr("lot + pmod(hash(node), lots)"))
        .repartitionById(num_partitions, "lot")
    )
    return (
        segments.alias("a")
        .hint("shuffle_hash")
        .join(substrings.alias("b"), ["lot", "key"])
    )


def _count_shared_segments(matches: DataFrame) -> DataFrame:
    """Count the segments of ``node`` found in ``other`` (``shared``), with the minimum ``needed``."""
    length_diff = "(a.size - b.size)"
    min_shared = expr("greatest(parts - edits - 1, 1) AS needed")
    max_left = _max_shift_sql("a.at div width", length_diff)
    max_right = _max_shift_sql("(a.at + a.span) div width", f"-{length_diff}")
    return (
        matches.filter(f"a.root != b.root AND {length_diff} <= edits")
        .filter(_contexts_match_sql("a.context", "b.context"))
        .filter("a.size > b.size OR a.size = b.size AND a.node > b.node")
        .filter(
            f"b.at + b.span >= a.at - {max_left} AND b.at <= a.at + a.span + {max_right}"
        )
        .groupBy("a.node", expr("b.node AS other"), min_shared)
        .agg(expr("sum(least(a.span, b.span) div width + 1) AS shared"))
    )


def _split_plain_and_repetitive(
    texts: DataFrame, wave: list[_PositionRange]
) -> tuple[DataFrame, DataFrame]:
    """Split the texts in the bands relevant to ``wave`` into non-repetitive and repetitive."""
    eligible = texts.filter(
        f"band BETWEEN {wave[0].band} AND {wave[-1].last_partner_band}"
    )
    return eligible.filter("NOT repetitive"), eligible.filter("repetitive")


def _extract_keyed_pieces(
    texts: DataFrame, wave: list[_PositionRange], extractor: _PieceExtractor
) -> DataFrame:
    """Extract segments or substrings with ``extractor``, merging duplicates in repetitive texts."""
    plain, repetitive = (
        extractor(subset, wave) for subset in _split_plain_and_repetitive(texts, wave)
    )
    return plain.selectExpr("0 AS span", "*").unionByName(_merged(repetitive))


def _merged(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces per text and zone, keeping the first position and the ``span`` covered."""
    return pieces.groupBy(*[name for name in pieces.columns if name != "at"]).agg(
        expr("min(at) AS at"), expr("max(at) - min(at) AS span")
    )


def _with_wave_layout(texts: DataFrame, wave: list[_PositionRange]) -> DataFrame:
    """Keep texts whose ``band`` has a position range in ``wave``, and add its layout columns.

    Buckets are numbered consecutively within a wave; ``base_lot`` is where zone 0 would begin.
    """
    field_names = "shortest", "longest", "width", "zone_width", "start", "end", "lots"

    def build_layout_sql(pos_range: _PositionRange | None, base_bucket: int) -> str:
        fields = ", ".join(
            f"{getattr(pos_range, name, 0)} AS {name}" for name in field_names
        )
        return f"struct({fields}, {base_bucket} AS base_lot)"

    layouts_by_band = ["NULL"] * (wave[-1].band + 1)
    bucket_offset = 0
    for pos_range in wave:
        layouts_by_band[pos_range.band] = build_layout_sql(
            pos_range,
            bucket_offset - pos_range.start // pos_range.zone_width * pos_range.lots,
        )
        bucket_offset += pos_range.all_lots
    # Unlike numeric literals, a constant array is not inlined by codegen, so all waves can reuse
    # the compiled code. Wrapping it in a generator stops Spark from copying it into every filter
    # that uses one of its fields. Nullable fields would give the generated methods too many
    # arguments for the JVM to optimise.
    layout_sql = f"coalesce(get(array({', '.join(layouts_by_band)}), band), {build_layout_sql(None, 0)})"
    return texts.selectExpr("*", f"inline(array({layout_sql}))").filter("width > 0")


def _repartition_across_cores(texts: DataFrame) -> DataFrame:
    return texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, "node")


def _extract_segments(texts: DataFrame, wave: list[_PositionRange]) -> DataFrame:
    """Return each text's segments, with one row per zone of ``wave`` that they can shift into."""
    min_position = f"at - {_max_shift_sql('part', 'least(size - shortest, edits)')}"
    max_position = f"at + {_max_shift_sql('part', 'least(longest - size, 0)')}"
    candidate_bands = expr(f"explode(sequence({_band('size - edits')}, band))")
    return (
        _repartition_across_cores(
            _with_wave_layout(texts.withColumn("band", candidate_bands), wave)
        )
        .selectExpr("*", "int(size div width) AS parts")
        # Skip the first segment when possible: it has no context to filter out chance matches.
        .selectExpr("*", "explode(sequence(int(parts - edits > 1), parts - 1)) AS part")
        .selectExpr("*", "part * width AS at")
        .selectExpr(
            "*",
            f"greatest({min_position}, start) AS low",
            f"least({max_position}, end) AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "*", "explode(sequence(low div zone_width, high div zone_width)) AS zone"
        )
        .select(
            *_piece_metadata_columns("zone"),
            "band",
            "edits",
            "parts",
            "width",
            "at",
            *_context_and_key_columns("at", "zone"),
        )
    )


def _filter_texts_in_wave(texts: DataFrame, wave: list[_PositionRange]) -> DataFrame:
    """Keep texts that have a substring starting in ``wave``, and add the layout columns."""
    return _with_wave_layout(texts.filter(f"band <= {wave[-1].band}"), wave).filter(
        "start <= size - width"
    )


def _extract_substrings(texts: DataFrame, wave: list[_PositionRange]) -> DataFrame:
    """Return one row per substring that starts in a position range of ``wave``."""
    zone_sql = "at div zone_width"
    return (
        _repartition_across_cores(_filter_texts_in_wave(texts, wave))
        .selectExpr("*", "explode(sequence(start, least(end, size - width))) AS at")
        .select(
            *_piece_metadata_columns(zone_sql),
            "at",
            *_context_and_key_columns("at", zone_sql),
        )
    )


def _extract_slices(texts: DataFrame, wave: list[_PositionRange]) -> DataFrame:
    """Slice ``octets`` per text and zone to cover the substrings starting at ``low`` to ``high``."""
    zones_sql = (
        "sequence(start div zone_width, least(end, size - width) div zone_width)"
    )
    first_index = "shiftright(low, 3)"
    last_index = "shiftright(high + greatest(width, 8), 3) + 1"
    octets = expr(
        f"slice(octets, {first_index} + 1, {last_index} - {first_index} + 1) AS octets"
    )
    return (
        _filter_texts_in_wave(texts, wave)
        .selectExpr("*", f"explode({zones_sql}) AS zone")
        .selectExpr("*", "int(zone * zone_width) AS low", "0 AS span")
        .selectExpr("*", "least(low + zone_width - 1, size - width) AS high")
        .select(
            *_piece_metadata_columns("zone"),
            "band",
            "width",
            "zone",
            "low",
            "high",
            "span",
            octets,
        )
    )


def _piece_metadata_columns(zone_sql: str) -> list[Column | str]:
    """Return text metadata columns, the zone's bucket count (``lots``) and first bucket (``lot``)."""
    return [
        "node",
        "root",
        "size",
        "lots",
        expr(f"base_lot + int({zone_sql}) * lots AS lot"),
    ]


def _context_and_key_columns(position_sql: str, zone_sql: str) -> list[Column]:
    """Build the ``context`` and join ``key`` columns for the piece at ``position_sql``.

    The context is the eight preceding characters. The key is a hash for the ``width`` characters
    starting at that position.
    """

    def read_int64_before(end_sql: str) -> str:
        index = f"shiftright({end_sql}, 3)"
        bit_offset = f"shiftleft(({end_sql}) & 7, 3)"
        low_bits = (
            f"shiftright(shiftrightunsigned(octets[{index} + 1], 8), 56 - {bit_offset})"
        )
        return f"shiftleft(octets[{index}], {bit_offset}) | {low_bits}"

    unused_bits = "8 * greatest(8 - width, 0)"
    prefix = (
        f"shiftrightunsigned({read_int64_before(f'{position_sql} + 8')}, {unused_bits})"
    )
    suffix = f"shiftleft({read_int64_before(f'{position_sql} + width')}, {unused_bits})"
    key = f"hash({prefix}, {suffix}, band, int({zone_sql}))"
    return [
        expr(f"{read_int64_before(position_sql)} AS context"),
        expr(f"{key} AS key"),
    ]


def _max_shift_sql(segment_index: str, length_diff: str) -> str:
    """Build SQL for the maximum position shift of a counted segment (see the module docstring).

    ``length_diff`` is positive when the change in length is in the direction of the shift.
    """
    return f"least({segment_index}, parts - 1 - {segment_index} + {length_diff}, shiftright(edits + {length_diff}, 1))"


def _contexts_match_sql(left: str, right: str) -> str:
    """Build a SQL predicate for whether two contexts may match over ``width`` characters.

    One edit is allowed, at the mismatch nearest to the segment.
    """
    width_mask = "(shiftleft(1L, 8 * (least(width, 8) - 1)) - 1)"
    diff_bits = f"(({left} ^ {right}) & {width_mask})"
    remaining_mask = f"({diff_bits} | -{diff_bits}) & {width_mask}"
    left_shifted, right_shifted = (
        f"shiftright({context}, 8)" for context in (left, right)
    )
    alignments = (
        (left_shifted, right_shifted),
        (left_shifted, right),
        (left, right_shifted),
    )
    return " OR ".join(
        f"(({lhs} ^ {rhs}) & {remaining_mask}) = 0" for lhs, rhs in alignments
    )
