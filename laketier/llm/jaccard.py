"""An exact Jaccard self-join on word shingles, by partitioning the universe of shingles.

Based on Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Two matching sets differ in fewer than ``needed`` shingles. A segment in which they differ accounts
for one difference, or two if deleting one shingle from either does not make them equal. A set
therefore finds all of its matches with ``needed`` index probes, at most two per segment.

1. Deduplicate identical sets. Prune sets with ``needed`` unique segments, since probing those is
   free and returns no candidates. This eliminates most of a corpus with one shuffle of hashes.
2. Build an inverted index of the remaining sets' segments, and probe each set's cheapest posting
   lists. Sets that still appear in long lists also index their segments' one-deletion
   neighbourhoods and reallocate their probes. Second probes let them avoid boilerplate segments.
3. Merge the members of probed posting lists into candidate clusters, without enumerating pairs.
4. Verify clusters against the texts, in blocks of bounded size. The cluster's most central set is
   replicated to each block as a hub, and sets connected to the hub need no pairwise comparison. A
   large group of near-duplicates thus takes linear work; only its outliers are compared with every
   block. Other groups in the cluster are split off by the triangle inequality and get their own
   hubs.

A text's set is its distinct word n-grams, after ASCII lowercasing. A text with too few words is one
shingle. A null or blank text has an empty set, which matches nothing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from laketier.functions.shapes import union_by_name
from laketier.llm.arrays import mix64, lengths_to_offsets, sum_by_sequence
from laketier.llm.frames import (
    ROW_KEY,
    Columns,
    join_sparse_results,
    pack_rows,
    map_groups,
    map_texts,
    ensure_parallelism,
    stored,
    unpack_rows,
)
from laketier.llm.shingles import (
    Segments,
    ShingleSets,
    SimilarityConfig,
    compute_pairwise_jaccard,
    compute_placements,
)
from laketier.operators.identity import component_roots
from laketier.operators.skew import lookup_join
from laketier.sources.scratch import materialize

# Target number of shingles per block. Each set counts as at least a thousandth of a block.
BLOCK_SHINGLES = 400_000
# Up to this posting list length, verifying members is cheaper than indexing their neighbourhoods.
LONG_POSTING_LIST_THRESHOLD = 4
# A cluster gets another hub only if it shrinks to this fraction, which bounds the number of passes.
SHRINK_RATIO = 15 / 16
# Tolerance for distance comparisons, well above any accumulated floating-point error.
_EPSILON = 1e-9
_SET_KEY = ["digest_low", "digest_high"]


@stored
def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row to a connected component of the Jaccard similarity graph.

    Returns ``ROW_KEY``, ``n_shingles``, ``component_id`` and ``group`` for each input row.
    ``component_id`` is the smallest id in the component, including the row's own; rows with null
    ids are matched but never supply the minimum. ``group`` identifies the component even when ids
    are null or duplicated, and is null for empty sets.

    ``count_links`` adds ``n_links``, the number of other rows that the row matches. This compares
    all block pairs in a cluster, which is quadratic in its number of distinct sets.
    """
    texts = pack_rows(ensure_parallelism(docs.select("doc_id", "text"))).drop("row")
    profiles = materialize(_build_set_profiles(texts, similarity))
    sets = materialize(_deduplicate_sets(profiles))
    posting_counts = _count_posting_lists(texts, similarity)
    members = _cluster_candidates(
        _find_candidate_sets(texts, sets, posting_counts), posting_counts, similarity
    )
    verify = _verify_all_block_pairs if count_links else _verify_around_hubs
    verified = verify(members, similarity, block_shingles)

    edges = verified.where("parent < node").select("node", "parent")
    components = sets.join(component_roots(edges), "node", "left")
    components = materialize(components.withColumn("group", coalesce("parent", "node")))
    component_ids = components.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    components = lookup_join(components, component_ids, ["group"])
    result_cols = ["component_id", "group"]
    if count_links:
        match_counts = verified.groupBy("node").agg(F.sum("reached").alias("reached"))
        components = components.join(match_counts, "node", "left")
        components = components.withColumn("n_links", coalesce("reached", "copies") - 1)
        result_cols.append("n_links")

    non_empty = lookup_join(
        profiles.where("n_shingles > 0"),
        components.select(*_SET_KEY, *result_cols),
        _SET_KEY,
    )
    empty = profiles.where("n_shingles = 0")
    empty = empty.withColumns({"component_id": col("doc_id"), "n_links": lit(0)})
    rows = non_empty.unionByName(empty, allowMissingColumns=True)
    return rows.select(*ROW_KEY, "n_shingles", *result_cols)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component. Rows with no words are always kept."""
    duplicate_keys = _select_representatives(docs, similarity)
    rows = pack_rows(docs).drop("text")
    singletons = join_sparse_results(rows, duplicate_keys, "left_anti")
    representatives = join_sparse_results(
        rows, duplicate_keys.where("stays"), "left_semi"
    ).dropDuplicates(ROW_KEY)
    return unpack_rows(singletons.unionByName(representatives))


@stored
def _select_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the row keys of multi-row components, with ``stays`` flagging each representative."""
    rows = jaccard_components(docs, similarity).where(isnotnull("group"))
    groups = rows.groupBy("group").agg(
        F.min(_representative_sort_key()).alias("first"), count("*").alias("n")
    )
    rows = lookup_join(rows, groups.where("n > 1"), ["group"], "inner")
    return rows.select(
        *ROW_KEY, _representative_sort_key().eqNullSafe(col("first")).alias("stays")
    ).distinct()


def _representative_sort_key() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *ROW_KEY)


def _build_shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> ShingleSets:
    return ShingleSets(pc.ascii_lower(texts), similarity.shingle_words)


def _build_set_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set size, 128-bit set digest, and required number of probes per band."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = _build_shingle_sets(batch["text"], similarity)
        digests = [
            sum_by_sequence(hashes, sets.offsets)
            for hashes in (sets.hashes, mix64(sets.hashes))
        ]
        text_idx, band, _, required_probes = compute_placements(sets.sizes, similarity)
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
        probes_by_band = pa.MapArray.from_arrays(offsets, band, required_probes)
        return [
            batch["doc_id"],
            batch["text_key"],
            sets.sizes,
            *digests,
            probes_by_band,
        ]

    ddl = (
        "doc_id long, text_key long, n_shingles long, digest_low long, digest_high long"
    )
    return map_texts(texts, profile_batch, f"{ddl}, needs map<int, int>")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with its number of ``copies`` and its first row key."""
    sets = profiles.where("n_shingles > 0").groupBy(*_SET_KEY, "n_shingles")
    sets = sets.agg(
        F.min(_representative_sort_key()).alias("first"),
        count("*").alias("copies"),
        first("needs").alias("needs"),
    )
    keys = {name: col("first")[name] for name in ROW_KEY}
    return sets.withColumns({**keys, "node": monotonically_increasing_id()}).drop(
        "first"
    )


@stored
def _count_posting_lists(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the corpus-wide posting lists by their smallest ``doc_id``, ``band`` and ``length``.

    ``signature`` is retained only for lists of three or more rows.
    """

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        segments = Segments(_build_shingle_sets(batch["text"], similarity), similarity)
        doc_ids = batch["doc_id"].take(segments.text[segments.placement])
        return [segments.signature, doc_ids, segments.band[segments.placement]]

    entries = map_texts(
        texts, compute_signatures, "signature long, doc_id long, band int"
    )
    posting_lists = entries.groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("band").alias("band"),
        count("*").alias("length"),
    )
    signature = expr("IF(length > 2, signature, NULL) AS signature")
    return posting_lists.groupBy("doc_id", "band", "length", signature).count()


@stored
def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, census: DataFrame
) -> DataFrame:
    """Return the sets with fewer unique segments than required probes, along with their texts."""
    # A posting list is unique to a set if its length equals the set's number of copies. An id
    # shared by several sets makes the owner ambiguous, so those sets remain candidates.
    set_info = first(struct("node", "copies", "needs")).alias("set")
    sets_by_id = sets.where(isnotnull("doc_id")).groupBy("doc_id")
    sets_by_id = sets_by_id.agg(count("*").alias("n"), set_info)
    unique_counts = census.groupBy("doc_id", col("length").alias("copies"), "band")
    unique_counts = unique_counts.agg(F.sum("count").alias("count"))
    unique_counts = unique_counts.join(
        sets_by_id.where("n = 1").select("doc_id", "set.*"), ["doc_id", "copies"]
    )
    pruned_bands = unique_counts.where("count >= needs[band]").groupBy(
        "node", size("needs").alias("bands")
    )
    pruned_sets = pruned_bands.count().where("count = bands")
    candidates = materialize(sets.drop("needs").join(pruned_sets, "node", "left_anti"))

    candidate_texts = join_sparse_results(texts, candidates, "inner").dropDuplicates(
        ["node"]
    )
    return candidate_texts.select("node", "copies", "n_shingles", "text")


def _build_inverted_index(
    suspects: DataFrame, similarity: SimilarityConfig, depth: int
) -> DataFrame:
    """Index each segment by its signature and, at depth 2, by its one-deletion signatures too.

    A set has ``depth`` possible probes per segment; ``spare`` is its surplus over those required.
    """

    def build_entries(batch: pa.RecordBatch) -> Columns:
        segments = Segments(_build_shingle_sets(batch["text"], similarity), similarity)
        postings = [(np.arange(len(segments.signature)), segments.signature)]
        if depth > 1:
            postings.append(segments.deletions())
        segment, signature = map(np.concatenate, zip(*postings, strict=True))
        placement = segments.placement[segment]
        return [
            signature,
            np.arange(len(segment)) < len(segments.signature),
            *batch.select(["node", "copies"]).take(segments.text[placement]).columns,
            segments.band[placement],
            segments.number[segment],
            (depth * segments.width - segments.needed)[placement],
        ]

    ddl = "signature long, is_whole boolean, node long, copies long, band int, segment int"
    return map_texts(ensure_parallelism(suspects), build_entries, f"{ddl}, spare int")


@stored
def _find_shared_entries(entries: DataFrame, census: DataFrame) -> DataFrame:
    """Return the entries and lengths of posting lists with a whole segment and any other entry.

    ``outsiders`` counts the rows that also contain the segment but are not in this index.
    """
    posting_lists = entries.groupBy("signature").agg(
        count_if("is_whole").alias("n_whole"),
        count_if(~col("is_whole")).alias("n_shrunk"),
        F.min(when(col("is_whole"), col("node"))).alias("head"),
        F.sum(when(col("is_whole"), col("copies"))).alias("insiders"),
    )
    posting_lists = posting_lists.where("n_whole > 0 AND n_whole + n_shrunk > 1")
    posting_lists = posting_lists.join(
        census.select("signature", "length"), "signature", "left"
    )
    posting_lists = posting_lists.withColumn(
        "outsiders", expr("coalesce(length - insiders, 0)")
    )
    return entries.drop("copies").join(
        materialize(posting_lists.drop("length", "insiders")), "signature"
    )


@stored
def _select_probes(shared: DataFrame, depth: int) -> DataFrame:
    """Select each set's probes that return candidates, skipping the ``spare`` most expensive.

    A segment's first probe looks up identical segments. Its second looks up neighbours: other
    segments' deletion variants that equal it (an ``is_deep`` read of its posting list), and
    segments that equal its own deletion variants. Lists with ``outsiders`` rank as most expensive,
    because they indicate boilerplate and would connect unrelated sets. The longest lists rank next.
    """
    sort_order = map(desc, ("outsiders", "cost", "second"))
    cost_window = Window.partitionBy("node", "band").orderBy(*sort_order)
    entry = struct("signature", "head", "is_whole")
    if depth == 1:
        probe_cols = {
            "cost": col("n_whole") - 1,
            "second": lit(0),
            "lists": array(entry),
        }
        probes = shared.withColumns(probe_cols)
    else:
        costs = shared.groupBy("node", "band", "segment", "spare").agg(
            expr("sum(IF(is_whole, n_whole - 1, 0))").alias("equal"),
            expr("sum(IF(is_whole, n_shrunk, n_whole))").alias("near"),
            expr("array(sum(IF(is_whole, outsiders, 0)), sum(outsiders))").alias(
                "outsiders"
            ),
            collect_list(entry).alias("lists"),
        )
        probes = costs.selectExpr(
            "*", "posexplode(array(equal, equal + near)) AS (second, cost)"
        )
        probes = probes.withColumn("outsiders", expr("outsiders[second]"))
    ranked = probes.where("cost > 0").withColumn("rank", row_number().over(cost_window))
    lookups = ranked.where("rank > spare").select("node", "second", inline("lists"))
    lookups = lookups.where("is_whole OR second = 1")
    return lookups.withColumn("is_deep", expr("is_whole AND second = 1"))


@stored
def _find_candidate_links(shared: DataFrame, depth: int) -> DataFrame:
    """Link each probing or matched ``node`` to ``head``, the first node of the posting list."""
    probes = _select_probes(shared, depth)
    probed_lists = materialize(
        probes.groupBy("signature").agg(F.max("is_deep").alias("is_deep"))
    )
    hits = shared.join(probed_lists, "signature").where("is_whole OR is_deep")
    hits = hits.select(
        "node",
        "head",
        (col("n_whole") > LONG_POSTING_LIST_THRESHOLD).alias("is_crowded"),
    )
    deletion_links = probes.where("NOT is_whole").select("node", "head", lit(False))
    return hits.union(deletion_links).distinct()


@stored
def _cluster_candidates(
    suspects: DataFrame, census: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidates linked to others by probes, with their ``cluster`` and ``centrality``.

    Centrality is the average number of sets that share each of a set's segments.
    """
    shared = _find_shared_entries(
        _build_inverted_index(suspects, similarity, depth=1), census
    )
    exact_links = _find_candidate_links(shared, depth=1)
    long_list_sets = materialize(
        suspects.join(exact_links.where("is_crowded"), "node", "left_semi")
    )
    links = exact_links.where("NOT is_crowded")
    if not long_list_sets.isEmpty():
        neighbours = _find_shared_entries(
            _build_inverted_index(long_list_sets, similarity, depth=2), census
        )
        links = links.union(_find_candidate_links(neighbours, depth=2))
    roots = component_roots(_build_spanning_edges(links))

    roots = roots.withColumnRenamed("parent", "cluster")
    clustered = roots.union(roots.select("cluster", "cluster").distinct())
    sets_per_segment = F.sum("n_whole") / (F.max("segment") + 1)
    band_centrality = shared.groupBy("node", "band").agg(
        sets_per_segment.alias("company")
    )
    centrality = band_centrality.groupBy("node").agg(
        F.max("company").alias("centrality")
    )
    return suspects.join(clustered, "node").join(centrality, "node")


def _build_spanning_edges(links: DataFrame) -> DataFrame:
    """Connect each node and its other heads to its smallest head, preserving the components.

    The larger a near-duplicate group, the more heads each of its sets links to. Nearly all of them
    share the same smallest head, though, so about one edge per set remains.
    """
    links = links.withColumn("low", F.min("head").over(Window.partitionBy("node")))
    endpoints = links.selectExpr("IF(head = low, node, head) AS other", "low")
    edges = endpoints.selectExpr(
        "greatest(other, low) AS node", "least(other, low) AS parent"
    )
    return edges.where("parent < node").distinct()


def _block_load(block_shingles: int) -> Column:
    """Return the fraction of a block's capacity that a set uses."""
    return greatest(col("n_shingles") / block_shingles, lit(0.001))


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add the cluster's ``hub`` and number of ``blocks``, and the member's ``block``."""
    clusters = members.groupBy("cluster").agg(
        least(ceil(F.sum(_block_load(block_shingles))), count("*")).alias("blocks"),
        max_by("node", struct("centrality", "copies", "node")).alias("hub"),
    )
    members = lookup_join(members, materialize(clusters), ["cluster"], "inner")
    return members.withColumn("block", pmod(xxhash64("node"), col("blocks")))


@stored
def _verify_around_hubs(
    members: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Verify enough candidate pairs to span every connected component.

    Each block is compared with its hub, and outliers are compared with every block. Deferred
    members go through another pass on their own, with a new hub not connected to the previous one.
    """
    results, columns = [], members.columns
    while True:
        members = _assign_blocks(members, block_shingles)
        blocks = expr("IF(node = hub, sequence(0, blocks - 1), array(block))")
        with_hubs = members.withColumn("low", explode(blocks)).withColumn(
            "high", col("low")
        )
        results.append(materialize(_verify_tiles(with_hubs, similarity)))

        multi_block = members.where("blocks > 1")
        spokes = multi_block.where("node != hub").select(
            "node", "cluster", "n_shingles"
        )
        spokes = materialize(spokes.join(results[-1], "node"))
        if spokes.where("NOT reaches_hub").isEmpty():
            break
        multi_block = multi_block.join(
            _classify_members(spokes, similarity, block_shingles), "node", "left"
        )
        results.append(_verify_outliers(multi_block, similarity, block_shingles))
        multi_block = multi_block.withColumn(
            "centrality", expr("IF(reaches_hub, -1, centrality)")
        )
        members = materialize(multi_block.where("moves_on").select(*columns))
        if members.isEmpty():
            break
    return union_by_name(results)


@stored
def _classify_members(
    spokes: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Classify non-hub members as outliers (``is_stray``), deferred (``moves_on``), or resolved.

    Nearly all members connected to a hub lie within some radius of it. Jaccard distance is a
    metric, so they cannot match a set that exceeds the radius by more than the distance threshold.
    If such distant sets fill more than a block, they are deferred to the next pass, along with the
    connected members outside the radius.
    """
    numerator, denominator = similarity.ratio
    radius = expr(
        "coalesce(approx_percentile(IF(reaches_hub, distance, NULL), 0.99), 0)"
    )
    radii = materialize(spokes.groupBy("cluster").agg(radius.alias("radius")))
    spokes = lookup_join(spokes, radii, ["cluster"], "inner")
    excess_distance = expr("distance - radius")
    is_connected = col("reaches_hub")
    is_distant = ~is_connected & (
        excess_distance > 1 - numerator / denominator + _EPSILON
    )
    is_outside = is_distant | (is_connected & (excess_distance > 0))

    exceeds_block = (
        F.sum(when(is_distant, _block_load(block_shingles)).otherwise(0)) > 1
    )
    shrinks_enough = avg(is_outside.cast("int")) <= SHRINK_RATIO
    clusters = spokes.groupBy("cluster").agg(
        (exceeds_block & shrinks_enough).alias("goes_on")
    )
    is_deferred = is_outside & col("goes_on")
    flags = {"is_stray": ~is_connected & ~is_deferred, "moves_on": is_deferred}
    spokes = lookup_join(
        spokes, materialize(clusters), ["cluster"], "inner"
    ).withColumns(flags)
    return spokes.select("node", "reaches_hub", *flags)


def _verify_outliers(
    members: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Move outliers to extra blocks, numbered from -1 down, and compare those with all blocks."""
    extra_blocks = members.where("is_stray").groupBy("cluster")
    extra_blocks = materialize(
        extra_blocks.agg(ceil(F.sum(_block_load(block_shingles))).alias("extra"))
    )
    block = expr("IF(is_stray, -1 - pmod(xxhash64(node), extra), block)")
    members = lookup_join(members, extra_blocks, ["cluster"], "inner").withColumn(
        "block", block
    )
    other_blocks = expr("sequence(-extra, IF(is_stray, blocks - 1, -1))")
    return _verify_tiles(_replicate_to_block_pairs(members, other_blocks), similarity)


@stored
def _verify_all_block_pairs(
    members: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Verify every pair of blocks in each cluster, counting each match exactly once."""
    members = _assign_blocks(members, block_shingles)
    return _verify_tiles(
        _replicate_to_block_pairs(members, expr("sequence(0, blocks - 1)")), similarity
    )


def _replicate_to_block_pairs(members: DataFrame, other_blocks: Column) -> DataFrame:
    """Replicate each member once for every block that its own block is compared with."""
    replicated = members.withColumn("other", explode(other_blocks))
    pair_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(pair_keys)


def _verify_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each member's smallest connected node and matching row count per tile (block pair).

    For tiles containing the hub, also report whether it ``reaches_hub`` and its hub ``distance``.
    """

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        adjacency, distances = compute_pairwise_jaccard(
            pc.ascii_lower(tile["text"]), similarity
        )
        parents = nodes[_label_components(adjacency)]
        is_hub = nodes == tile["hub"][0].as_py()
        hub_cols = np.isin(parents, parents[is_hub]), distances[is_hub].sum(axis=0)
        if tile["low"][0] != tile["high"][0]:
            adjacency &= blocks[:, None] != blocks
        return [nodes, parents, adjacency @ tile["copies"].to_numpy(), *hub_cols]

    keys = ["cluster", "low", "high"]
    tiles = tiles.select(*keys, "block", "hub", "node", "copies", "text")
    ddl = "node long, parent long, reached long, reaches_hub boolean, distance double"
    return map_groups(tiles, keys, verify_tile, ddl)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
