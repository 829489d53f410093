"""Near-duplicate detection with SimHash, using anchor points as blocking keys to find similar fingerprints.

The anchors are the codewords of the Hamming code of length 31, a perfect code with covering radius 1. Each
fingerprint is assigned to its nearest anchor as a "resident", and replicated as a "visitor" to the anchors
within the covering radius plus the threshold. It is therefore compared with every fingerprint within the
threshold at that fingerprint's nearest anchor.

Covering all 64 bits at once would take about 100,000 replicas per fingerprint. However, two fingerprints within
4 bits differ in at most 2 bits of the low half or at most 1 bit of the high half, so each half is covered
separately with its share of the threshold. Each pair only needs one comparison, so anchors numerically below
a fingerprint's nearest anchor are skipped. This gives 86 replicas on average, with no false negatives.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from haulmap.llm.sieve import Sieve
from haulmap.llm.texts import pack_rows, apply_text_udf, slice_by_size, unpack_rows
from haulmap.llm.words import Words, buffers, concat_ranges
from haulmap.operators.components import connected_components, label_components
from haulmap.operators.lookup import salted_lookup
from haulmap.runtime.columns import Columns, to_numpy_arrays, mark_run_starts
from haulmap.runtime.scratch import spill
from haulmap.runtime.tasks import (
    map_whole_groups,
    get_shuffle_partitions,
    get_max_task_rows,
)

SEED = 42
CODE_LENGTH = 31
COVERING_RADIUS = 1
# Beyond this distance, each fingerprint would be replicated to many thousands of anchors.
MAX_HAMMING_DISTANCE = 7
# A skewed anchor is split into tiles of about this many residents by this many visitors.
TILE_SIDE = 2048
# Sample one in this many fingerprints to detect skewed anchors. This affects partitioning only, not the result.
SKEW_SAMPLING_FACTOR = 32
PAIR_BATCH_SIZE = 1 << 20


def simhash(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    Words are split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words, or the
    whole text if it is shorter, is hashed with XXH64. A bit is set if it is set in more than half of the hashes.
    Null text and text without words have the fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint", text
    )["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``, reading only the id and text columns.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Empty and null texts form a group like any other. Duplicate
    rows are preserved. ``component_id`` is null only if every id in the group is null.
    """
    hashed = spill(
        docs.select(
            col(doc_id).alias("doc_id"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    distinct = spill(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = spill(
        hamming_components(distinct.select("fingerprint"), max_distance).join(
            distinct, "fingerprint"
        )
    )
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("name"))
    labelled = salted_lookup(
        components, min_ids, "component", spread_by="fingerprint"
    ).select("fingerprint", "name")
    groups = distinct.join(labelled, "fingerprint", "left")
    groups = groups.select(
        "fingerprint", coalesce("name", "first_id").alias("component_id")
    )
    members = salted_lookup(hashed, groups, "fingerprint", spread_by="doc_id")
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each ``near_duplicate_groups`` group.

    Null ids sort first here. Among rows with the same id and text, an arbitrary one is kept. Texts are shuffled
    only for dropped rows, rows with a duplicate id and text, and false positives of the ``Sieve`` Bloom filter.
    """
    # Cast the key to the nullable type it has once stored; otherwise the join would shuffle the texts a second time.
    stored_type = (
        f"struct<id: {docs.schema[doc_id].dataType.simpleString()}, text_hash: bigint>"
    )
    keyed = pack_rows(docs, doc_id=struct(doc_id, xxhash64(text)).cast(stored_type))
    groups = near_duplicate_groups(
        keyed.select("doc_id", col("row")[text].alias("text")), **options
    )
    key_stats = groups.groupBy("doc_id").agg(
        expr("count(*) AS n_rows"), expr("any(doc_id = component_id) AS stays")
    )
    duplicates = spill(key_stats.where("n_rows > 1 OR NOT stays"))
    bloom_filter = Sieve.of(duplicates, "doc_id")
    deduplicated = (
        bloom_filter.caught(keyed)
        .dropDuplicates(["doc_id"])
        .join(duplicates.where("NOT stays"), "doc_id", "anti")
    )
    return unpack_rows(bloom_filter.passed(keyed).unionByName(deduplicated))


def hamming_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint, component`` for distinct ``fingerprints`` with a neighbour within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    spark = fingerprints.sparkSession
    tile_side = min(TILE_SIDE, get_max_task_rows(spark))
    sample = fingerprints.where(xxhash64("fingerprint") % SKEW_SAMPLING_FACTOR == 0)
    tile_grids = (
        _assign_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(
            (count_if("resident") * SKEW_SAMPLING_FACTOR / tile_side + 1)
            .cast("int")
            .alias("n_rows"),
            (count_if(~col("resident")) * SKEW_SAMPLING_FACTOR / tile_side + 1)
            .cast("int")
            .alias("n_columns"),
        )
    )
    tile_grids = spill(tile_grids.where("n_rows * n_columns > 1"))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 4
    )
    repartitioned = fingerprints.repartition(n_partitions, "fingerprint")
    replicas = (
        _assign_anchors(repartitioned, max_distance)
        .join(tile_grids, "anchor", "left")
        .fillna(1, ["n_rows", "n_columns"])
    )
    tiled = replicas.select(
        "anchor", explode(_assign_tiles()).alias("tile"), "resident", "fingerprint"
    )
    find_edges = partial(_find_spanning_edges, max_distance)
    edges = map_whole_groups(
        tiled, ["anchor", "tile"], find_edges, "a bigint, b bigint", order=["resident"]
    )
    return connected_components(edges.distinct().withColumn("area", col("a"))).toDF(
        "fingerprint", "component"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Words.of(texts)
    offsets, data = buffers(pc.binary_join_element_wise(words.flat, "", " "))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    start_word = concat_ranges(words.offsets[:-1], n_shingles)
    end_word = start_word + np.repeat(
        np.minimum(words.counts, shingle_words), n_shingles
    )
    shingles = map(
        data.__getitem__,
        map(slice, offsets[start_word].data, (offsets[end_word] - 1).data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(start_word)
    )

    # Counting each text's byte values takes 8 passes, whereas counting individual bits would take 64.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(2 * bit_counts > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    }


def _build_flip_table(spark: SparkSession, max_distance: int) -> DataFrame:
    """Map each half and syndrome to the ``flips`` masks that yield an anchor (73,000 rows at the maximum distance)."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    rows = [
        (
            half,
            reduce(xor, positions, 0),
            sum(1 << pos - 1 for pos in positions),
            is_resident,
        )
        for half, threshold in enumerate(thresholds)
        for is_resident, radius in (
            (True, COVERING_RADIUS),
            (False, COVERING_RADIUS + threshold),
        )
        for n_flips in range(radius + 1)
        for positions in combinations(range(1, CODE_LENGTH + 1), n_flips)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["half", "syndrome", "flips", "resident"])
    )


def _assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``anchor, resident, fingerprint``: per fingerprint, one resident row per half plus its visitor rows."""
    halves = array(
        *(
            shiftright("fingerprint", shift).bitwiseAND(2**CODE_LENGTH - 1)
            for shift in (0, 32)
        )
    )
    bits = col("bits")
    parity_masks = [
        sum(1 << pos - 1 for pos in range(1, CODE_LENGTH + 1) if pos >> k & 1)
        for k in range(5)
    ]
    syndrome = sum(
        bit_count(bits.bitwiseAND(mask)) % 2 * 2**k
        for k, mask in enumerate(parity_masks)
    ).cast("bigint")
    exploded = fingerprints.select(
        "fingerprint", posexplode(halves).alias("half", "bits")
    )
    flip_table = broadcast(_build_flip_table(fingerprints.sparkSession, max_distance))
    candidates = exploded.withColumn("syndrome", syndrome).join(
        flip_table, ["half", "syndrome"]
    )
    pruned = candidates.where(
        "(bits ^ flips) >= (bits ^ shiftright(shiftleft(1L, int(syndrome)), 1))"
    )
    return pruned.selectExpr(
        "2 * (bits ^ flips) + half AS anchor", "resident", "fingerprint"
    )


def _assign_tiles() -> Column:
    """Assign a resident to a row of its anchor's tile grid and a visitor to a column, so each pair shares one tile."""
    n_rows = col("n_rows").cast("bigint")
    n_columns = col("n_columns")
    row = pmod(F.hash("fingerprint"), n_rows)
    column = pmod(F.hash("fingerprint"), n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    return when(col("resident"), row_tiles).otherwise(
        sequence(column, n_rows * n_columns - 1, n_columns)
    )


def _find_spanning_edges(max_distance: int, tiles: pa.Table) -> Columns:
    """Compare each tile's residents with its visitors and return a spanning forest of the matching fingerprints."""
    anchor, tile, is_resident, fingerprint = to_numpy_arrays(
        tiles, "anchor", "tile", "resident", "fingerprint"
    )
    is_group_start = mark_run_starts(anchor, tile)
    group = np.cumsum(is_group_start) - 1
    residents = np.flatnonzero(is_resident)
    first_visitor = np.flatnonzero(is_group_start)[group[residents]]
    n_visitors = np.bincount(group[~is_resident], minlength=group[-1] + 1)[
        group[residents]
    ]
    nodes, node_ids = np.unique(fingerprint, return_inverse=True)
    root = np.arange(len(nodes))
    for batch in slice_by_size(n_visitors, PAIR_BATCH_SIZE):
        a = np.repeat(residents[batch], n_visitors[batch])
        b = concat_ranges(first_visitor[batch], n_visitors[batch])
        is_match = (
            np.bitwise_count((fingerprint[a] ^ fingerprint[b]).view(np.uint64))
            <= max_distance
        )
        root = label_components(
            len(nodes), root[node_ids[a[is_match]]], root[node_ids[b[is_match]]]
        )[root]
    is_child = nodes[root] != nodes
    return {"a": nodes[root[is_child]], "b": nodes[is_child]}
