"""Near-duplicate detection: an exact Jaccard self-join on word shingles, with adaptive prefix filtering.

Each set is sorted from its rarest shingle to its most frequent. If two sets of sizes a and b need an overlap of o to
reach the threshold, their first m common shingles lie within the first a - o + m of one set and the first b - o + m
of the other. Each document chooses its own m, and therefore its prefix length, by estimated cost
(`choose_required_matches`). A pair is verified only if its prefix match count reaches the smaller of its two m values.

A cluster of near duplicates would produce a quadratic number of pairs. To avoid this, each document is first compared
only with the hub (most central member) of each of its posting lists. A second pass then checks only the pairs that
are not yet connected. The resulting connected components are still exact.

A-Z are lowercased, words are split on ASCII whitespace, and shingles are compared by 64-bit hash. A text with too few
words forms a single shingle; a null or blank text has no shingles and matches nothing. Texts are never truncated.
Rows that share an id count as one document (see `deduplicate_by_id`), and rows with a null id are never compared.
Empty input produces an empty result.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    arrays_zip,
    bit_count,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import (
    assign_group_representatives,
    select_doc_texts,
    deduplicate_by_id,
    settle,
)
from tallyhouse.llm.id_sets import IdSet
from tallyhouse.llm.shingles import PARITY_WORDS, build_shingle_profiles
from tallyhouse.llm.words import CHUNK_BYTES
from tallyhouse.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Long posting lists are self-joined in square tiles with about this many entries per side.
TILE_ENTRIES = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each document with a non-null id.

    Two documents share an edge if their Jaccard similarity is at least `threshold`. `component_id` is the smallest id
    in the document's connected component, and `class_id` is the smallest id with an identical shingle set.
    """
    return _build_groups(deduplicate_by_id(docs), shingle_size, threshold, chunk_bytes)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component. All columns are preserved."""
    docs = deduplicate_by_id(docs)
    return IdSet(
        _build_groups(docs, shingle_size, threshold, CHUNK_BYTES).where(
            "doc_id <> component_id"
        )
    ).drop(docs)


def find_similar_pairs(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`a` < `b`, `similarity`) and each `doc_id` with its `class_id`.

    A class contains the documents with identical shingle sets and is identified by its smallest id. The output is
    nearly quadratic for a large cluster of near duplicates; `find_near_duplicate_groups` avoids generating those pairs.
    """
    threshold_ratio = _as_fraction(threshold)
    profiles, classes, shingle_sets = _deduplicate_shingle_sets(
        deduplicate_by_id(docs), shingle_size, threshold_ratio, chunk_bytes
    )
    similar_pairs = _verify_candidate_pairs(
        _find_cross_component_pairs(
            _build_postings(shingle_sets.withColumn("component", col("doc_id")))
        ),
        shingle_sets,
        threshold_ratio,
    )
    members = profiles.select("doc_id").join(classes, "doc_id", "left")
    return similar_pairs, members.select(
        "doc_id", coalesce("first_id", "doc_id").alias("class_id")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def _deduplicate_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, chunk_bytes: int
) -> tuple[DataFrame, ...]:
    """Return all profiles, the classes of identical sets among matchable ones, and the representatives' profiles."""
    profiles = build_shingle_profiles(
        select_doc_texts(docs), shingle_size, threshold, chunk_bytes
    )
    matchable = profiles.where("digest IS NOT NULL")
    classes = settle(assign_group_representatives(matchable, "digest"))
    representatives = matchable.drop("digest").join(
        broadcast_if_small(classes.where("doc_id = first_id")), "doc_id"
    )
    # A set whose prefix shingles occur only within its own class cannot match any other set.
    return (
        profiles,
        classes,
        settle(representatives.where(array_max("prefix_counts") > col("group_size"))),
    )


def _build_groups(
    docs: DataFrame, shingle_size: int, threshold: float, chunk_bytes: int
) -> DataFrame:
    threshold_ratio = _as_fraction(threshold)
    profiles, classes, shingle_sets = _deduplicate_shingle_sets(
        docs, shingle_size, threshold_ratio, chunk_bytes
    )
    hub_components = connected_components(
        _verify_candidate_pairs(
            _pair_with_hubs(_build_postings(shingle_sets)),
            shingle_sets,
            threshold_ratio,
        ).select("a", "b")
    )
    cross_edges = _verify_candidate_pairs(
        _find_cross_component_pairs(
            _build_postings(_assign_components(shingle_sets, "doc_id", hub_components))
        ),
        shingle_sets,
        threshold_ratio,
    )
    components = connected_components(
        cross_edges.select("a", "b").union(hub_components)
    )

    members = _assign_components(classes, "first_id", components)
    return (
        profiles.select("doc_id", "size")
        .join(members, "doc_id", "left")
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            coalesce("first_id", "doc_id").alias("class_id"),
        )
    )


def _assign_components(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("component", coalesce("component", key))


def _build_postings(shingle_sets: DataFrame) -> DataFrame:
    """Return a posting (`shingle`, `entry`) for each prefix shingle that also occurs outside the set's own class."""
    prefix = arrays_zip(
        F.slice("shared", 1, size("prefix_counts")).alias("shingle"), "prefix_counts"
    )
    with_prefix = shingle_sets.withColumns(
        {"own": col("size") - size("shared"), "prefix": prefix}
    )
    exploded = with_prefix.select(
        "*", posexplode("prefix").alias("index", "item")
    ).where("item.prefix_counts > group_size")
    position = (col("own") + col("index")).alias("position")
    entry = struct("doc_id", "size", "own", "matches", "parity", position)
    return exploded.withColumns({"shingle": col("item.shingle"), "entry": entry})


def _pair_with_hubs(postings: DataFrame) -> DataFrame:
    """Pair each entry (`one`) with the most central entry of its posting list (`other`)."""
    hub = max_by("entry", struct("centrality", bitwise_not("doc_id")))
    hubs = settle(
        postings.groupBy("shingle")
        .agg(hub.alias("other"), count("*").alias("n"))
        .where("n > 1")
    )
    pairs = postings.select("shingle", col("entry").alias("one")).join(hubs, "shingle")
    return pairs.where("one.doc_id <> other.doc_id")


def _find_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return the pairs of entries (`one`, `other`) that share a posting list but belong to different components.

    At least one entry must be outside the list's largest component, so pairs within it are never generated.
    """
    component_counts = postings.groupBy("shingle", "component").count()
    tile_grids = component_counts.groupBy("shingle").agg(
        max_by("component", struct("count", "component")).alias("largest"),
        ceil((F.sum("count") - F.max("count")) / TILE_ENTRIES).alias("rows"),
        ceil(F.sum("count") / TILE_ENTRIES).alias("columns"),
    )
    entries = postings.join(settle(tile_grids.where("rows > 0")), "shingle")
    entry = struct(
        "entry.*", "component", (col("component") != col("largest")).alias("outside")
    )
    entries = settle(entries.select("shingle", "rows", "columns", entry.alias("entry")))

    def assign_tiles(
        df: DataFrame, entry_alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        hashed_index = pmod(xxhash64("entry.doc_id"), col(hashed_axis)).alias(
            hashed_axis
        )
        replicated_indices = explode(sequence(lit(0), col(replicated_axis) - 1)).alias(
            replicated_axis
        )
        return df.select(
            "shingle", col("entry").alias(entry_alias), hashed_index, replicated_indices
        )

    outside_largest = assign_tiles(
        entries.where("entry.outside"), "one", "rows", "columns"
    )
    pairs = outside_largest.join(
        assign_tiles(entries, "other", "columns", "rows").hint("merge"),
        ["shingle", "rows", "columns"],
    )
    return pairs.where(
        "one.component <> other.component AND (NOT other.outside OR one.doc_id < other.doc_id)"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the document pairs that meet `threshold`, given one (`one`, `other`) row per posting list they share."""
    left, right = col("one"), col("other")
    size_sum = left["size"] + right["size"]
    required_matches = least(left["matches"], right["matches"])

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("bigint") * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    min_suffix_size = least(
        left["size"] - left["position"], right["size"] - right["position"]
    )
    hamming_distance = sum(
        bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    parity_bound = shiftright(
        size_sum - left["own"] - right["own"] - hamming_distance, 1
    )
    max_overlap = least(
        min_suffix_size + required_matches - 1,
        parity_bound,
        left["size"],
        right["size"],
    )
    feasible = candidates.where(meets_threshold(max_overlap, size_sum))
    doc_ids = left["doc_id"], right["doc_id"]
    pair_stats = feasible.groupBy(
        least(*doc_ids).alias("a"), greatest(*doc_ids).alias("b")
    ).agg(
        (count("*") >= F.min(required_matches)).alias("enough"),
        F.min(size_sum).alias("sizes"),
    )
    pairs = pair_stats.where("enough")
    for side in "ab":
        pairs = pairs.join(
            shingle_sets.select(
                col("doc_id").alias(side), col("shared").alias(f"set_{side}")
            ),
            side,
        )
    intersection_size = size(array_intersect("set_a", "set_b"))
    size_sum = col("sizes")
    return pairs.where(meets_threshold(intersection_size, size_sum)).select(
        "a",
        "b",
        (intersection_size / (size_sum - intersection_size)).alias("similarity"),
    )
