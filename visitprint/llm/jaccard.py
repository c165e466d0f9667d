"""Near-duplicate detection using an exact Jaccard similarity join on word shingles with count-vector R-trees.

A single tree over the whole corpus would prune little, because in high dimensions the bounding boxes of unrelated sets
all overlap. Sets are first assigned to candidate buckets (the `home` column) such that similar sets always share a
bucket, and each bucket gets its own tree:

1. `shingles` reduces each distinct set to the runs of shingles that it shares with others.
2. Prefix filtering: with runs ordered rarest first, the first run two similar sets share must occur while enough weight
   remains in both. These runs form a set's prefix (the `leading` column). Mostly original texts have an empty prefix,
   and boilerplate appears in a prefix only when the text contains little else.
3. A run's bucket is the smallest set id with that run in its prefix. Each set goes to the few buckets of its prefix.
4. `tiles` indexes each bucket's count vectors, prunes by the overlap bound and verifies the remaining candidates.

Skewed buckets are split into slices of bounded size, and each task holds at most two slices.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitprint.errors import InputError
from visitprint.llm.columns import input_row_struct, row_key
from visitprint.llm.components import connected_components
from visitprint.llm.shingles import ShingleSets, build_shingle_sets
from visitprint.llm.tiles import find_all_links, find_spanning_links
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize

# Fixed load added to each set's run count, so that the number of sets per slice is bounded too.
BASE_LOAD_PER_SET = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when their sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    `slice_load` is the approximate number of runs per slice of a skewed bucket. It does not affect the results.
    """

    width: int = 5
    percent: int = 75
    slice_load: int = 2**19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise InputError("width must be positive, and percent from 1 to 100")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    `component_id` is the smallest id in the row's connected component, and `component_size` is its row count.
    Exact duplicates are linked, and the threshold is inclusive. Null or wordless text has no shingles and forms a
    singleton. Rows that share an id are compared by their own texts. Rows with a null id are linked like any other,
    and a component of only such rows has a null `component_id`. Long texts are never truncated.
    """
    return _assign_components(documents, config).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id per component, breaking ties by content hash. Input columns are preserved."""
    duplicates = _assign_components(documents, config).filter("component_size > 1")
    keep_flags = duplicates.groupBy("row_key").agg(
        F.expr("any(row_key = keeper) AS stays"), F.count("*").alias("n_rows")
    )
    dedup_keys = materialize(
        keep_flags.filter("NOT stays OR n_rows > 1").drop("n_rows")
    )
    rows = lookup_join(
        documents.select(input_row_struct(), row_key()),
        dedup_keys,
        "row_key",
        traffic=duplicates,
    )
    deduplicated = rows.filter("stays IS NULL").select("row")
    if not dedup_keys.filter("stays").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            rows.filter("stays").groupBy("row_key").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping of documents to sets.

    Links have the set ids `left` < `right`, `n_common` and `n_union`. Members have `doc_id`, `n_shingles` and `set_id`.
    Links grow quadratically with near-duplicate group size; `find_near_duplicate_groups` avoids enumerating them.
    """
    sets = build_shingle_sets(documents, config.width)
    profiles = _build_set_profiles(sets, config.percent)
    assignments = _assign_candidate_buckets(profiles).withColumns(
        {"label": F.col("set_id"), "settled": F.lit(False)}
    )
    links = find_all_links(
        _build_slice_pair_tiles(assignments, config.slice_load).join(
            profiles, "set_id"
        ),
        config.percent,
    )
    return links.distinct(), sets.members.drop("row_key")


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    sets = build_shingle_sets(documents, config.width)
    roots = _find_set_components(_build_set_profiles(sets, config.percent), config)
    members = _add_component_labels(sets.members, roots)
    components = members.filter("label IS NOT NULL").groupBy("label")
    canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias(
        "first"
    )
    groups = components.agg(canonical_doc, F.count("*").alias("n_rows")).filter(
        "n_rows > 1"
    )
    groups = materialize(
        groups.selectExpr(
            "label", "first.doc_id AS first_id", "first.row_key AS keeper", "n_rows"
        )
    )
    return lookup_join(members, groups, "label").withColumns(
        {
            "component_id": F.coalesce("first_id", "doc_id"),
            "component_size": F.coalesce("n_rows", F.lit(1)),
        }
    )


def _build_set_profiles(sets: ShingleSets, percent: int) -> DataFrame:
    """Return `size`, `runs`, `weights` and the prefix (`leading`) for each set that could have a link."""
    sizes = sets.members.groupBy("set_id").agg(F.max("n_shingles").alias("size"))
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("run")
    )
    runs = sets.runs.join(sizes, "set_id").withColumn(
        "weight_left", F.sum("weight").over(frequency_window)
    )
    in_prefix = 100 * F.col("weight_left") >= percent * F.col("size")
    profiles = runs.groupBy("set_id", "size").agg(
        F.collect_list(F.struct("run", "weight")).alias("entries"),
        F.collect_list(F.when(in_prefix, F.col("run"))).alias("leading"),
    )
    columns = (
        "set_id",
        "size",
        "entries.run AS runs",
        "entries.weight AS weights",
        "leading",
    )
    return materialize(profiles.filter(F.size("leading") > 0).selectExpr(*columns))


def _assign_candidate_buckets(profiles: DataFrame) -> DataFrame:
    """Return one row per `set_id` and candidate bucket (`home`), with the `load` that the set adds to the bucket."""
    prefix_runs = profiles.select(
        "set_id",
        (F.size("runs") + BASE_LOAD_PER_SET).alias("load"),
        F.explode("leading").alias("run"),
    )
    buckets = (
        prefix_runs.groupBy("run")
        .agg(F.min("set_id").alias("home"), F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    assignments = lookup_join(
        prefix_runs, materialize(buckets.drop("n_sets")), "run", "inner"
    )
    return materialize(assignments.select("home", "set_id", "load").distinct())


def _find_set_components(profiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find the connected components of the sets, in time linear in the size of a near-duplicate group.

    The first pass salts each set in a skewed bucket into two random slices, which is enough to connect a dense group.
    Pairs within the bucket's largest component are then redundant, so the second pass compares only the remaining sets
    against the whole bucket.
    """

    def find_links(tiles: DataFrame) -> DataFrame:
        return find_spanning_links(tiles.join(profiles, "set_id"), config.percent)

    assignments = _assign_candidate_buckets(profiles)
    n_slices = _slice_count(F.col("load"), config.slice_load).alias("slices")
    skewed_buckets = materialize(
        assignments.groupBy("home").agg(n_slices).filter("slices > 1")
    )
    assignments = lookup_join(assignments, skewed_buckets, "home")
    salts = (
        F.pmod(F.xxhash64("home", "set_id", F.lit(seed)), "slices") for seed in range(2)
    )
    tile = F.explode(
        F.array_distinct(F.array(*(F.xxhash64("home", salt) for salt in salts)))
    ).alias("tile")
    roots = connected_components(
        find_links(assignments.select("set_id", F.col("set_id").alias("label"), tile))
    )
    if skewed_buckets.isEmpty():
        return roots

    labelled = _add_component_labels(
        assignments.filter("slices > 1").drop("slices"), roots
    )
    largest = (
        labelled.groupBy("home", "label")
        .count()
        .groupBy("home")
        .agg(F.expr("max(struct(count, label)) AS top"))
    )
    labelled = lookup_join(
        labelled,
        materialize(largest.selectExpr("home", "top.label AS largest")),
        "home",
    )
    second_pass_tiles = _build_slice_pair_tiles(
        labelled.withColumn("settled", F.col("label") == F.col("largest")),
        config.slice_load,
    )
    missed_links = materialize(find_links(second_pass_tiles))
    return (
        roots
        if missed_links.isEmpty()
        else connected_components(roots.union(missed_links))
    )


def _build_slice_pair_tiles(assignments: DataFrame, slice_load: int) -> DataFrame:
    """Build tiles from pairs of slices, so that any two sets in a bucket share a tile unless both are `settled`."""
    load, settled = F.col("load"), F.col("settled")
    slice_counts = assignments.groupBy("home").agg(
        _slice_count(F.when(~settled, load), slice_load).alias("n_open"),
        _slice_count(F.when(settled, load), slice_load).alias("n_settled"),
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    set_hash = F.xxhash64("set_id")
    slice_id = F.when(settled, n_open + F.pmod(set_hash, n_settled)).otherwise(
        F.pmod(set_hash, n_open)
    )
    partner_slices = F.sequence(
        F.lit(0), F.when(settled, n_open).otherwise(n_open + n_settled) - 1
    )
    with_counts = lookup_join(
        assignments, materialize(slice_counts.filter(n_open > 0)), "home", "inner"
    )
    tile = F.xxhash64(
        "home", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    ).alias("tile")
    return with_counts.withColumn("partner", F.explode(partner_slices)).select(
        "set_id", "label", tile
    )


def _slice_count(load: Column, slice_load: int) -> Column:
    return F.ceil(F.zeroifnull(F.sum(load)) / slice_load)


def _add_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `label` column identifying the connected component of each row's set."""
    with_roots = lookup_join(rows, roots.withColumnRenamed("node", "set_id"), "set_id")
    return with_roots.withColumn("label", F.coalesce("root", "set_id")).drop("root")
