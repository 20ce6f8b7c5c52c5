"""Find byte substrings that repeat across documents and remove them from all but the first document.

A corpus-wide suffix array does not fit on one machine, and shuffling every suffix would shuffle 50x the text size.
The array is therefore built in partitions, and only over candidate regions:

1. Split texts into tiles (``leadtime.llm.tiles``). Shuffle only the anchor hashes to find the anchors that
   occur in more than one document.
2. Extract the tiles of those anchors and deduplicate them.
3. Partition the distinct tiles by anchor. Each task builds a suffix array over its tiles and scans it
   for maximal repeats (``leadtime.llm.suffix_array``). Hot anchors are split into subtrees to limit skew.
4. Join back to the tile locations to get every occurrence of every repeat.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from leadtime.llm.arrays import (
    lengths_to_bounds,
    assign_buckets,
    owners,
    concat_ranges,
    run_bounds,
    splitmix64,
    segment_sums,
)
from leadtime.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    map_batches,
    map_texts,
    slice_batch,
    rebatch_by_key,
)
from leadtime.llm.documents import (
    beside_texts,
    select_texts_with_unique_ids,
    find_exact_duplicates,
    lookup,
    staged,
)
from leadtime.llm.parcels import group_by_bucket, pack, unpack_payloads
from leadtime.llm.suffix_array import ALL_OFFSETS, SuffixArray
from leadtime.llm.tiles import split_into_tiles

MIN_LENGTH = 50
MAX_TILES_PER_ANCHOR = 1 << 12
BYTES_PER_BUCKET = 1 << 24

_SCAN_BYTES = 6 << 20
_TILES_PER_BATCH = 1 << 12
_TILE_KEYS = ["anchor", "tile"]
_MEMBERS_SCHEMA = "anchor int, tile long, offset int, length int, group_id long, first_doc long, n_occurrences long, decisive boolean"


@dataclass(frozen=True)
class RepeatIndex:
    """Repeated substrings of a corpus, built by ``find_repeats``. Positions are 0-based UTF-8 byte offsets.

    ``copies`` lists the later exact duplicates of each text. Their original represents them in all groups.
    """

    min_length: int
    texts: DataFrame
    copies: DataFrame
    places: DataFrame
    members: DataFrame

    def tile_groups(self) -> DataFrame:
        """Return ``(group_id, length, n_occurrences, doc_id, start)`` per occurrence of each tile-maximal repeat."""
        occurrences = self.places.join(self.members, _TILE_KEYS)
        return occurrences.select(
            "group_id",
            "length",
            "n_occurrences",
            "doc_id",
            expr("start + offset AS start"),
        )

    def groups(self) -> DataFrame:
        """Like ``tile_groups``, but for repeats of any length that are maximal in the full texts.

        Groups that overlap or adjoin in all their occurrences are merged into chains, and each chain is then extended
        while all its occurrences match. Every repeated window is covered by a group with exactly its occurrences.
        """
        chains = self._chains().withColumn("open", lit(True))
        flank_size = self.min_length
        while not (chains := staged(chains, "repeat-chains")).filter("open").isEmpty():
            before = f"reverse(hex(substring(binary(text), greatest(start - {flank_size}, 0) + 1, least(start, {flank_size}))))"
            after = f"hex(substring(binary(text), start + length + 1, {flank_size}))"
            open_groups = (
                chains.filter("open").join(self.texts, "doc_id").groupBy("group_id")
            )
            extensions = lookup(
                open_groups.agg(
                    _common_prefix_length(before).alias("before"),
                    _common_prefix_length(after).alias("after"),
                ),
                "flanks",
            )
            updates = {name: col(name) - col("before") for name in ("start", "lead")}
            updates |= {
                "length": expr("before + length + after"),
                "open": greatest("before", "after") == flank_size,
            }
            chains = (
                chains.join(extensions, "group_id", "left")
                .fillna(0)
                .withColumns(updates)
                .drop("before", "after")
            )
            flank_size *= 8
        rekeyed = chains.withColumn("group_id", xxhash64("layout", "lead"))
        return rekeyed.select(
            "group_id", "length", "n_occurrences", "doc_id", "start"
        ).distinct()

    def remove(self) -> DataFrame:
        """Return ``(doc_id, n_bytes, spans, kept)`` per document, removing repeats also found in a smaller ``doc_id``.

        ``spans`` lists the merged removed ranges as ``(start, end)``. ``kept`` is binary because a span boundary can
        fall inside a multi-byte character. Repeats confined to a single document are not removed.
        """
        duplicates = self.places.join(
            self.members.filter("decisive"), _TILE_KEYS
        ).filter("doc_id > first_doc")
        packed_span = expr("shiftleft(bigint(start + offset), 32) + length")
        doc_spans = duplicates.groupBy("doc_id").agg(
            collect_list(packed_span).alias("cuts")
        )
        copy_flags = self.copies.select("doc_id", lit(True).alias("is_copy"))
        annotated = self.texts.join(
            staged(doc_spans.unionByName(copy_flags, True), "repeat-cuts"),
            "doc_id",
            "left",
        )
        size = octet_length("text").cast("long")
        spans = when(col("is_copy") & (size >= self.min_length), array(size)).otherwise(
            col("cuts")
        )
        schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
        return map_texts(
            annotated.select("doc_id", "text", spans.alias("cuts")),
            _remove_spans,
            schema,
        )

    def _chains(self) -> DataFrame:
        """Return each chain's occurrences, with the first one's start as ``lead`` and a hash of their ``layout``."""
        occurrences = staged(self.tile_groups(), "repeat-occurrences")
        first_starts = occurrences.groupBy("group_id").agg(
            F.min(struct("doc_id", "start"))["start"].alias("lead")
        )
        layout = bit_xor(xxhash64("doc_id", expr("start - lead"))).alias("layout")
        with_first_start = occurrences.join(
            lookup(first_starts, "repeat-leads"), "group_id"
        )
        group_spans = with_first_start.groupBy(
            "group_id", "lead", expr("lead + length AS end")
        ).agg(layout)
        # Groups with the same layout first occur in the same document, which bounds the window partition size.
        layout_window = Window.partitionBy("layout").orderBy("lead", "end")
        starts_chain = col("lead") > F.max("end").over(
            layout_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        chained = group_spans.withColumn("opens", starts_chain).withColumn(
            "chain", count_if("opens").over(layout_window)
        )
        chains = chained.groupBy("layout", "chain").agg(
            min_by("group_id", struct("lead", "end")).alias("group_id"),
            F.min("lead").alias("lead"),
            expr("max(end) - min(lead) AS length"),
        )
        return occurrences.drop("length").join(
            lookup(chains.drop("chain"), "chain-extents"), "group_id"
        )


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_tiles_per_anchor: int = MAX_TILES_PER_ANCHOR,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
) -> RepeatIndex:
    """Find every substring of at least ``min_length`` bytes that occurs in two or more documents.

    Matches never cross document boundaries. Null texts are treated as empty, texts are searched in full, and empty
    input gives empty results. Rows with a null id are dropped, and for duplicate ids the greatest text is used.
    An anchor with more than ``max_tiles_per_anchor`` distinct tiles is scanned in partitions of at most that many
    suffixes, which does not change the result.
    """
    if min_length < 8:
        raise ValueError(f"A repeat must have at least 8 bytes, not {min_length}.")
    if max_tiles_per_anchor < 1:
        raise ValueError(
            f"An anchor must have room for a tile, not for {max_tiles_per_anchor}."
        )
    texts = select_texts_with_unique_ids(docs)
    exact_duplicates = find_exact_duplicates(texts)
    unique_texts = texts.join(beside_texts(exact_duplicates), "doc_id", "left_anti")
    tile_locations = _locate_tiles(
        unique_texts,
        _find_shared_anchors(unique_texts, min_length, bytes_per_bucket),
        min_length,
    )
    deduplicated = tile_locations.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        count("*").alias("n_occurrences"),
    )
    tiles = staged(deduplicated, "distinct-tiles")
    tile_counts = tiles.groupBy("anchor").count()
    hot_anchors = lookup(
        tile_counts.filter(col("count") > max_tiles_per_anchor), "crowded-anchors"
    )
    unsplit_cols = {
        "offset": lit(ALL_OFFSETS),
        "length": lit(min_length),
        "part": col("anchor").cast("long"),
    }
    unsplit_tiles = tiles.join(hot_anchors, "anchor", "left_anti").withColumns(
        unsplit_cols
    )
    if hot_anchors.isEmpty():
        members = _scan_suffix_arrays(unsplit_tiles, min_length)
    else:
        subtrees, ancestor_repeats = _split_hot_anchors(
            tiles.join(hot_anchors, "anchor", "left_semi"),
            min_length,
            max_tiles_per_anchor,
        )
        members = _scan_suffix_arrays(
            unsplit_tiles.unionByName(subtrees), min_length
        ).unionByName(ancestor_repeats)
    return RepeatIndex(
        min_length,
        texts,
        exact_duplicates,
        tile_locations.drop("content"),
        staged(members, "repeat-members"),
    )


def _find_shared_anchors(
    texts: DataFrame, window_size: int, bytes_per_bucket: int
) -> DataFrame:
    """Return ``(doc_id, numbers)``: the indices of each document's tiles whose anchor may occur in another document.

    If an anchor is already known to be shared within a batch, only one representative goes to the anchor's bucket
    and the rest are bucketed by document id. This prevents skew from very common passages.
    """
    n_buckets = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / bytes_per_bucket
    )

    def bucket_anchors(batch: pa.RecordBatch) -> dict:
        tiles = split_into_tiles(batch["text"], window_size)
        doc_ids = batch["doc_id"].to_numpy()[tiles.rows]
        tile_indices = concat_ranges(0, np.bincount(tiles.rows))
        is_shared, is_representative = _flag_shared_keys(tiles.anchors, doc_ids)
        is_redundant = is_shared & ~is_representative
        bucket_ids, order, bounds = group_by_bucket(
            assign_buckets(
                np.where(is_redundant, splitmix64(doc_ids), tiles.anchors), n_buckets
            )
        )
        fields = (
            doc_ids,
            np.where(is_redundant, 0, tiles.anchors.astype(np.uint32)),
            tile_indices << 1 | is_shared,
        )
        return {
            "bucket": bucket_ids,
            "parcel": pack(bounds, *(field[order] for field in fields), ascending=True),
        }

    def match_anchors(batches: Batches) -> Batches:
        for bucket in rebatch_by_key(batches, "bucket"):
            _, doc_ids, anchor_hashes, packed_indices = unpack_payloads(
                bucket["parcel"], 3, ascending=True
            )
            is_shared = _flag_shared_keys(anchor_hashes, doc_ids)[0] | (
                packed_indices & 1 > 0
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[is_shared],
                    "number": (packed_indices[is_shared] >> 1).astype(np.int32),
                }
            )

    # Sort for determinism, so a retried task assigns every anchor to the same bucket as its first attempt.
    bucketed = map_texts(
        texts.sortWithinPartitions("doc_id"),
        bucket_anchors,
        "bucket long, parcel binary",
        _SCAN_BYTES,
    )
    by_bucket = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    # A bucket holds few tiles per document, so map-side aggregation would not shrink this shuffle.
    matched = map_batches(
        by_bucket, match_anchors, "doc_id long, number int"
    ).repartition("doc_id")
    return staged(
        matched.groupBy("doc_id").agg(collect_list("number").alias("numbers")),
        "shared-anchors",
    )


def _flag_shared_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: items whose key occurs in multiple documents, and one representative item per key."""
    order = np.argsort(keys)
    key_bounds = run_bounds(keys[order])
    ordered_ids = doc_ids[order]
    is_shared, is_representative = np.zeros((2, len(keys)), bool)
    is_representative[order[key_bounds[:-1]]] = True
    id_changed = (ordered_ids != np.roll(ordered_ids, 1)) & ~is_representative[order]
    is_shared[order] = np.repeat(
        segment_sums(id_changed, key_bounds) > 0, np.diff(key_bounds)
    )
    return is_shared, is_representative


def _locate_tiles(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Return ``(doc_id, start, anchor, content, tile)`` per candidate tile. Anchor and tile hash form a 96-bit key."""

    def extract_tiles(batches: Batches) -> Batches:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in slice_batch(input_batch, "text")
        ):
            tiles, (data, bounds) = split_into_tiles(
                batch["text"], window_size
            ), flatten_bytes(batch["text"])
            tile_indices, list_bounds = flatten_lists(batch["numbers"])
            selected = np.sort(
                np.searchsorted(tiles.rows, owners(list_bounds)) + tile_indices
            )
            # Emit in chunks: a long run of one byte has a tile at every position, expanding to 50x its size.
            for chunk_start in range(0, len(selected), _TILES_PER_BATCH):
                rows, starts, lengths, anchors = (
                    column[selected[chunk_start : chunk_start + _TILES_PER_BATCH]]
                    for column in tiles
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "start": starts.astype(np.int32),
                        "anchor": anchors.astype(np.int32),
                        "content": to_binary_array(
                            data[concat_ranges(bounds[rows] + starts, lengths)],
                            lengths_to_bounds(lengths),
                        ),
                    }
                )

    schema = "doc_id long, start int, anchor int, content binary"
    tile_locations = map_batches(
        texts.join(candidates, "doc_id"), extract_tiles, schema
    )
    return staged(tile_locations.withColumn("tile", xxhash64("content")), "tile-places")


def _scan_suffix_arrays(tiles: DataFrame, min_length: int) -> DataFrame:
    """Return one row per occurrence of each repeat among the distinct tiles.

    Each tile contributes the suffix at ``offset``, or all its suffixes, to its ``part``. A part only reports repeats
    of at least its ``length``. An occurrence is ``decisive`` unless the tile itself already occurs in the repeat's
    first document, in which case the group for the whole tile removes the same bytes.
    """

    def scan_suffix_arrays(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "part", _TILES_PER_BATCH):
            first_docs, last_docs, counts, tile_hashes, suffix_offsets, min_lengths = (
                batch[key].to_numpy()
                for key in (
                    "first_doc",
                    "last_doc",
                    "n_occurrences",
                    "tile",
                    "offset",
                    "length",
                )
            )
            sizes = np.diff(flatten_bytes(batch["content"])[1])
            part_sizes = np.diff(run_bounds(batch["part"].to_numpy()))
            (candidate_rows,) = np.nonzero(np.repeat(part_sizes > 1, part_sizes))
            contents = flatten_bytes(batch["content"].take(candidate_rows))
            repeats = SuffixArray.build(
                *contents, min_length, suffix_offsets[candidate_rows]
            ).maximal_repeats()
            members, lengths = candidate_rows[repeats.strings], np.repeat(
                repeats.lengths, np.diff(repeats.bounds)
            )

            # A tile that is not itself a repeat among the distinct tiles is a leaf; its occurrences form one group.
            leaves = np.setdiff1d(
                np.flatnonzero(suffix_offsets <= 0),
                members[lengths == sizes[members]],
                assume_unique=True,
            )
            members, lengths = np.append(members, leaves), np.append(
                lengths, sizes[leaves]
            )
            offsets = np.pad(repeats.offsets, (0, len(leaves)))
            bounds = np.append(
                repeats.bounds, repeats.bounds[-1] + 1 + np.arange(len(leaves))
            )

            def reduce_by_group(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
                return np.repeat(reducer.reduceat(values, bounds[:-1]), np.diff(bounds))

            first_doc = reduce_by_group(np.minimum, first_docs[members])
            occurrences = pa.record_batch(
                {
                    **{name: batch[name].take(members) for name in _TILE_KEYS},
                    "offset": offsets.astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "group_id": reduce_by_group(
                        np.add,
                        splitmix64(
                            tile_hashes[members] + (offsets << 32 | lengths)
                        ).view(np.int64),
                    ),
                    "first_doc": first_doc,
                    "n_occurrences": reduce_by_group(np.add, counts[members]),
                    "decisive": (lengths == sizes[members])
                    | (first_doc < first_docs[members]),
                }
            )
            yield occurrences.filter(
                (first_doc < reduce_by_group(np.maximum, last_docs[members]))
                & (lengths >= min_lengths[members])
            )

    by_part = tiles.repartition("part").sortWithinPartitions("part")
    return map_batches(
        by_part.withColumn("tile", xxhash64("content")),
        scan_suffix_arrays,
        _MEMBERS_SCHEMA,
    )


def _split_hot_anchors(
    tiles: DataFrame, window_size: int, max_suffixes: int
) -> tuple[DataFrame, DataFrame]:
    """Split the LCP interval trees of hot anchors. Return the subtrees to scan and the repeats at their ancestors.

    Each suffix is partitioned by the hash of its shortest prefix, at least one window long, that is shared by at most
    ``max_suffixes`` suffixes. Usually that is the window itself, so there are no ancestor intervals. Intervals of more
    frequent prefixes are too large for one task, so an aggregation checks them for left- and right-diversity.
    """
    offset = col("offset")
    length = col("length")
    size = F.length("content")
    prefix = substring("content", offset + 1, length)

    def is_diverse(position: Column) -> Column:
        byte_hash = xxhash64(substring("content", position, 1))
        return (F.min(byte_hash) != F.max(byte_hash)) | bool_or(
            ~position.between(1, size)
        )

    suffixes = tiles.withColumn("offset", explode(sequence(lit(0), size - window_size)))
    windows = suffixes.withColumn("length", lit(window_size)).withColumn(
        "prefix", prefix
    )
    hot_windows = lookup(
        windows.groupBy("prefix").count().filter(col("count") > max_suffixes),
        "common-windows",
    )
    prefixes = windows.join(hot_windows, "prefix", "left_semi")
    prefixes = prefixes.withColumn(
        "length", explode(sequence(length, size - offset))
    ).withColumn("prefix", prefix)
    is_repeat = (
        is_diverse(offset)
        & is_diverse(offset + length + 1)
        & (F.min("first_doc") < F.max("last_doc"))
    )
    intervals = prefixes.groupBy("prefix").agg(
        count("*").alias("suffixes"),
        is_repeat.alias("is_repeat"),
        F.min("first_doc").alias("earliest"),
        F.sum("n_occurrences").alias("total"),
    )
    prefixes = prefixes.join(
        lookup(intervals.filter(col("suffixes") > max_suffixes), "trunk"),
        "prefix",
        "left",
    )

    split_suffixes = (
        prefixes.filter("suffixes IS NULL")
        .groupBy(suffixes.columns)
        .agg(F.min("length").alias("length"))
    )
    subtrees = (
        windows.join(hot_windows, "prefix", "left_anti")
        .drop("prefix")
        .unionByName(split_suffixes)
    )
    ancestor_repeats = prefixes.filter("is_repeat").select(
        "anchor",
        xxhash64("content").alias("tile"),
        "offset",
        "length",
        xxhash64("prefix").alias("group_id"),
        col("earliest").alias("first_doc"),
        col("total").alias("n_occurrences"),
        ((length == size) | (col("earliest") < col("first_doc"))).alias("decisive"),
    )
    return subtrees.withColumn("part", xxhash64(prefix)), ancestor_repeats


def _common_prefix_length(hex_expr: str) -> Column:
    """Return the common prefix length in bytes of a group's hex strings, which equals that of their min and max."""
    matches_expr = f"zip_with(split(min({hex_expr}), ''), split(max({hex_expr}), ''), (one, other) -> one <=> other)"
    return expr(
        f"int((array_position(array_append({matches_expr}, false), false) - 1) div 2)"
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Remove each text's ``cuts``: spans packed with the start in the high 32 bits and the length in the low 32."""
    data, bounds = flatten_bytes(batch["text"])
    packed_spans, list_bounds = flatten_lists(batch["cuts"])
    # Pad each text by one position so spans from adjacent texts are not merged.
    padded_bounds = bounds + np.arange(len(bounds))
    packed_spans = np.sort(packed_spans + (padded_bounds[owners(list_bounds)] << 32))
    starts = packed_spans >> 32
    max_ends = np.maximum.accumulate(starts + (packed_spans & 0xFFFFFFFF))
    is_new_span = starts > np.append(-1, max_ends)[:-1]
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    span_bounds = np.searchsorted(starts, padded_bounds)
    rows = owners(span_bounds)

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts - rows, ends - starts)] = False
    spans = pa.StructArray.from_arrays(
        [starts - padded_bounds[rows], ends - padded_bounds[rows]], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(bounds),
        "spans": pa.ListArray.from_arrays(span_bounds, spans),
        "kept": to_binary_array(
            data[keep_mask],
            bounds - lengths_to_bounds(segment_sums(ends - starts, span_bounds)),
        ),
    }
