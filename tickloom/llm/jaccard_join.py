"""Group near-duplicate documents with an exact metric-space similarity join on word shingles.

Pivots partition a region into Voronoi cells, and the triangle inequality determines which boundary
documents must be replicated to neighbouring cells. Partitions are joined recursively: across tasks
while they are large, then within a single task (``region_join``).

Unrelated documents are all at distance 1, so random pivots cannot separate them. The initial
partitioning uses prefix filtering instead: each shingle's pivot is the minimum of the sets that
contain it, and a set is assigned to the pivot regions of its rarest shingles. This prefix is long
enough that any two matching sets share a shingle in it, and therefore a region.

Sets of the same size that differ only in shingles found in no other set are equivalent: they are at
the same distance from every other set. Only one representative per equivalence class is joined, so
a template filled in with different numbers or names costs no more than a single text.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm import region_join
from tickloom.llm.components import connected_components
from tickloom.llm.keys import filter_by_key, row_key
from tickloom.llm.region_join import (
    BOTH_SIDES,
    LEFT,
    MAX_DEPTH,
    NUM_PIVOTS,
    RIGHT,
    WIDE_WINDOW_THRESHOLD,
)
from tickloom.llm.shingles import summarize_shingle_set, find_shared_shingles
from tickloom.operators.joins import join_lookup
from tickloom.workspace import checkpoint_dataframe

# Approximate limits on the number of sets and shingles in a region joined by a single task.
TASK_SETS = 4_096
SHINGLES_PER_TASK = 2_000_000
MEMBER_COLUMNS = ("region", "side", "key", "size", "copies", "shingles", "earlier")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. ``component_id`` is the smallest ``doc_id`` in the connected component. Texts
    are never truncated, and null or empty texts have no links. Duplicate rows link to each other
    like any identical texts. Rows with null or non-unique ids are still linked, and a component
    with only null ids has a null ``component_id``. Other columns are ignored. Empty input returns
    no rows.
    """
    return _assign_components(docs, width, percent).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate group, preserving all columns.

    Keeps a single copy of the row with the smallest id, with nulls sorted last. Texts without words
    have no links, so they are all kept.
    """
    duplicate_keys = checkpoint_dataframe(
        _assign_components(docs, width, percent)
        .filter(col("n_links") > 0)
        .groupBy("row_key", (col("row_key") == col("first_row")).alias("first"))
        .count()
        .filter(~col("first") | (col("count") > 1))
    )
    canonical_copies = filter_by_key(docs, duplicate_keys.filter("first"), "left_semi")
    deduplicated = canonical_copies.dropDuplicates(["doc_id", "text"])
    return filter_by_key(docs, duplicate_keys, "left_anti").union(deduplicated)


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's set size and, if linked, its link count and component's canonical row."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent lie between 1 and 100")
    summary = summarize_shingle_set("text", width).alias("set")
    doc_sets = checkpoint_dataframe(
        docs.select("doc_id", row_key(docs).alias("row_key"), summary).select(
            "doc_id", "row_key", "set.*"
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    distinct_sets = checkpoint_dataframe(
        doc_sets.filter(col("key").isNotNull())
        .groupBy("key", "size")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    shared_shingles = find_shared_shingles(docs, width, distinct_sets.drop("first"))
    links = _find_links(_select_pivots(shared_shingles, percent), percent)

    edges = links.filter(col("key") != col("root")).toDF("node", "parent", "links")
    roots = connected_components(edges).toDF("key", "root")
    linked_sets = checkpoint_dataframe(
        distinct_sets.join(
            links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(roots, "key", "left")
        .select("key", "first", "n_links", coalesce("root", "key").alias("root"))
    )
    canonical_rows = checkpoint_dataframe(
        linked_sets.groupBy("root").agg(F.min("first").alias("first"))
    )
    assignments = checkpoint_dataframe(
        join_lookup(linked_sets.drop("first"), canonical_rows, ["root"]).select(
            "key",
            "n_links",
            col("first.doc_id").alias("first_id"),
            col("first.row_key").alias("first_row"),
        )
    )
    return join_lookup(doc_sets, assignments, ["key"], "left")


def _select_pivots(shared_shingles: DataFrame, percent: int) -> DataFrame:
    """Return the sets that pass the prefix filter, with the ``pivots`` of their initial regions.

    At most ``100 - percent`` percent of a set's shingles can be missing from a match, so a
    rarest-first prefix one shingle longer than that must overlap the match's prefix. Shingles
    unique to a set sort first; most sets fill their prefix with these and are pruned. Equivalent
    sets get the same ``profile``.
    """
    min_overlap = floor((col("size") * percent + 99) / 100)
    prefix_length = (size("shingles") - min_overlap + 1).cast("int")
    prefix = F.slice(sort_array(arrays_zip("shingles", "pivots")), 1, prefix_length)
    return checkpoint_dataframe(
        shared_shingles.filter(prefix_length > 0)
        .withColumn("pivots", sort_array(array_distinct(prefix["pivots"])))
        .withColumn("profile", xxhash64("size", sort_array("shingles")))
    )


def _find_links(candidates: DataFrame, percent: int) -> DataFrame:
    """Return rows of a set's ``key``, a connected ``root`` and a ``links`` count to sum by key."""
    key = col("key")
    representative = col("leader")
    overlap = size("shingles").cast("long")
    is_mutual_match = 100 * overlap >= percent * (2 * col("size") - overlap)
    equivalence_classes = checkpoint_dataframe(
        candidates.groupBy("profile", is_mutual_match.alias("mutual"))
        .agg(
            F.min("key").alias("leader"),
            F.sum("copies").alias("total"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .drop("n")
    )
    classified = join_lookup(candidates, equivalence_classes, ["profile"], "left")
    members = (
        classified.filter(representative.isNull() | (key == representative))
        .withColumn("copies", coalesce("total", "copies"))
        .select("*", posexplode("pivots").alias("at", "region"))
        .withColumns(
            {"earlier": F.slice("pivots", 1, col("at")), "side": lit(BOTH_SIDES)}
        )
        .select(*MEMBER_COLUMNS)
    )
    links = checkpoint_dataframe(join_regions(members, percent))

    external_links = checkpoint_dataframe(
        links.groupBy(key.alias("leader"))
        .agg(F.sum("links").alias("outside"))
        .join(equivalence_classes, "leader", "left_semi")
    )
    internal_count = when(col("mutual"), col("total") - col("copies")).otherwise(0)
    inherited_count = when(
        key != representative, coalesce("outside", lit(0))
    ).otherwise(0)
    class_links = join_lookup(
        classified.filter(representative.isNotNull()),
        external_links,
        ["leader"],
        "left",
    ).select(
        key,
        representative.alias("root"),
        (internal_count + inherited_count).alias("links"),
    )
    return links.unionByName(checkpoint_dataframe(class_links.filter(col("links") > 0)))


def join_regions(members: DataFrame, percent: int) -> DataFrame:
    """Split oversized regions until each fits in a task, then run the similarity join per region."""
    load = F.sum(1 / TASK_SETS + size("shingles") / SHINGLES_PER_TASK).alias("load")
    task_sized_dfs = []
    for depth in range(MAX_DEPTH + 1):
        oversized = checkpoint_dataframe(
            members.groupBy("region").agg(load).filter(col("load") > 1)
        )
        if oversized.isEmpty():
            task_sized_dfs.append(members)
            break
        task_sized_dfs.append(join_lookup(members, oversized, ["region"], "left_anti"))
        assigned = checkpoint_dataframe(
            _assign_voronoi_cells(
                join_lookup(members, oversized, ["region"]), percent, depth
            )
        )
        window_fraction = avg(size("windows") / col("cells"))
        is_wide = (window_fraction >= WIDE_WINDOW_THRESHOLD) | lit(depth == MAX_DEPTH)
        flagged = join_lookup(
            assigned,
            checkpoint_dataframe(assigned.groupBy("region").agg(is_wide.alias("wide"))),
            ["region"],
        )
        task_sized_dfs.append(_assign_tiles(flagged.filter("wide")))
        members = _replicate_to_partitions(
            flagged.filter(~col("wide")), col("home"), col("windows")
        )

    def join_one_region(region: pa.Table) -> pa.Table:
        return region_join.join_region(region, percent)

    regions = reduce(DataFrame.unionByName, task_sized_dfs).groupBy("region")
    return regions.applyInArrow(join_one_region, "key long, root long, links long")


def _assign_voronoi_cells(members: DataFrame, percent: int, depth: int) -> DataFrame:
    """Sample pivots per region; add each set's nearest cell (``home``) and boundary ``windows``."""
    sample_hash = xxhash64("key", lit(depth))
    pivots = (
        members.groupBy("region", pmod(sample_hash, NUM_PIVOTS).alias("cell"))
        .agg(min_by(struct("key", "size", "shingles"), sample_hash).alias("pivot"))
        .groupBy("region")
        .agg(sort_array(collect_list("pivot")).alias("pivots"))
    )

    def jaccard_distance(pivot: Column) -> Column:
        overlap = size(array_intersect("shingles", pivot["shingles"]))
        return 2 - (col("size") + pivot["size"]) / (
            col("size") + pivot["size"] - overlap
        )

    distances = col("distances")
    max_distance = array_min(distances) + region_join.window_width(percent)
    cells = sequence(lit(0), size(distances) - 1)
    return (
        join_lookup(members, checkpoint_dataframe(pivots), ["region"])
        .withColumn("distances", transform("pivots", jaccard_distance))
        .select(
            *members.columns,
            size(distances).alias("cells"),
            (array_position(distances, array_min(distances)) - 1)
            .cast("int")
            .alias("home"),
            F.filter(cells, lambda cell: distances[cell] <= max_distance).alias(
                "windows"
            ),
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition regions that pivots cannot split, so that any two cells fit in one task."""
    num_cells = ceil(2 * col("load")).cast("int")
    home_cell = pmod(xxhash64("key", "region"), num_cells).cast("int")
    return _replicate_to_partitions(members, home_cell, sequence(lit(0), num_cells - 1))


def _replicate_to_partitions(
    members: DataFrame, home_cell: Column, windows: Column
) -> DataFrame:
    """Replicate each set to the partitions that join its home cell with each cell in ``windows``."""
    side = col("side")
    home = col("home")
    other = col("other")
    pair_side = when(home < other, LEFT).when(home > other, RIGHT).otherwise(BOTH_SIDES)
    left_key = xxhash64("region", home, other)
    right_key = xxhash64("region", other, home)
    return (
        members.select(
            *MEMBER_COLUMNS, home_cell.alias("home"), explode(windows).alias("other")
        )
        .withColumn("side", when(side == BOTH_SIDES, pair_side).otherwise(side))
        .withColumn("region", when(side == RIGHT, right_key).otherwise(left_key))
        .select(*MEMBER_COLUMNS)
    )
