"""Near-duplicate detection using an exact Jaccard self-join on word shingles with grouped prefix filtering.

Shingles are sorted by ascending document frequency. Two sets that meet the similarity threshold must
share one of their first few shingles, the *prefix*. Following Bouros, Ge and Mamoulis
("Spatio-textual similarity joins", 2012), sets with the same size and prefix are collapsed into a
*group*. Group pairs are filtered first, and only the remaining candidates are expanded and verified.

Five optimizations reduce the work without losing any matches:

- A shingle that occurs only once can't be shared. Most prefixes contain only such shingles, so those
  documents are pruned before any set is shuffled.
- Identical sets are deduplicated before the join.
- Group pairs must pass size, positional and bitmap filters.
- A first pass compares each group only with the best candidate group (the *hub*) of each prefix shingle.
  This connects a cluster of near duplicates using a few pairs per member. A second pass compares only
  groups that are still in different components.
- The second pass joins only within compatible size bands. When several shingles occur in exactly the
  same groups, such as those of a shared passage, only the first is used as a join key.

Groups in different components that share such a shingle must still be compared. For texts assembled from
a few common blocks, the number of comparisons is quadratic in the corpus size. They run inside a
``tiled_join``, which balances them across tasks, and only pairs that pass the filters are emitted.

Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from sojourn.llm.arrays import list_sums
from sojourn.llm.census import CountLookup, map_with_global_counts
from sojourn.llm.components import connected_components
from sojourn.llm.shards import SHARD_BYTES, Shards, filter_by_row_ids, shard_of
from sojourn.llm.shingles import compute_shingle_sets
from sojourn.llm.tiles import tiled_join
from sojourn.operators.scaling import prepare_for_skew_join
from sojourn.scratch import Workspace, workspace, written

# Bitmap size in 64-bit words. Each shingle toggles one bit in its set's bitmap, so the Hamming distance
# between two bitmaps is a lower bound on the number of shingles in which the sets differ.
BITMAP_WORDS = 8

# Bitmaps are compared for every candidate group pair, which is much faster on scalar columns than on arrays.
_BITMAP_AND_COLUMNS = [f"in_all_{i}" for i in range(BITMAP_WORDS)]
_BITMAP_OR_COLUMNS = [f"in_any_{i}" for i in range(BITMAP_WORDS)]

_BYTES_PER_WORD = 6
_SHINGLE_SET_SCHEMA = "row_id long, doc_id long, size long, shared array<long>, prefix array<long>, bitmap array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and the minimum Jaccard similarity (``percent``) for documents to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the percentage must be from 1 to 100."
            )

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the prefix length guaranteed to share a shingle with any matching set."""
        return np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)

    def allows(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets with ``overlap`` common shingles meet the similarity threshold."""
        return overlap * 100 >= (size_sum - overlap) * self.percent

    def band(self, size: Column) -> Column:
        """Return the logarithmic band of ``size``. A set's largest possible match is about one band higher."""
        return floor(log(max(100 / self.percent, 1.01), size))

    def bands_of_partners(self, size: Column) -> Column:
        """Return every ``band`` that can contain an equal-sized or smaller match for a set of this ``size``."""
        return sequence(self.band(ceil(size * self.percent / 100)), self.band(size))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component, for every row.
    See ``compute_shingle_sets`` for the definition of a shingle.

    Null texts and texts without words match nothing. Duplicate rows match each other. Rows with a null id
    are matched as usual, and ``component_id`` is null only if every id in the component is null. Texts are
    never truncated. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    with workspace(docs.sparkSession) as work:
        shards = Shards.of(docs.select("doc_id", "text"), work.new_path(), shard_bytes)
        components = _PrefixJoin(shards, similarity, work).classes()
        return written(
            components.selectExpr(
                "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    shards = Shards.of(docs, shard_bytes=shard_bytes)
    with workspace(docs.sparkSession) as work:
        components = _PrefixJoin(shards, similarity, work).classes()
        return shards.without(
            written(components.filter("row_id != first.row_id").select("row_id"))
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return all matching pairs as ``doc_id``, the greater ``other_id`` and their ``jaccard`` similarity.

    Documents with identical shingle sets are represented by the smallest id, and the others are paired only
    with that representative. A cluster of distinct texts produces a quadratic number of pairs, so prefer
    ``find_near_duplicates`` for such data.
    """
    with workspace(docs.sparkSession) as work:
        shards = Shards.of(docs.select("doc_id", "text"), work.new_path(), shard_bytes)
        return written(_PrefixJoin(shards, similarity, work).links())


class _PrefixJoin:
    """A prefix-filtered self-join and its intermediate DataFrames.

    Attributes:
        sets: the set size of every row. Candidate rows also have their ``shared`` shingles and prefix.
        copies: maps each candidate row to the ``member`` that represents all rows with the same set.
        members: the ``group`` and ``bitmap`` of each representative.
        postings: inverted index with one row per group and prefix ``shingle``. Includes the set ``size``, the
            group's first member (``leader``) and the number of shingles from this one onward (``rest``).
    """

    def __init__(self, shards: Shards, similarity: SimilarityConfig, work: Workspace):
        self.similarity, self.work = similarity, work
        sets = _build_prefix_sets(shards, similarity).select("*", shard_of("row_id"))
        self.sets = shards.sharding.bucketed(sets, work.new_path())

        # A set containing a globally unique shingle has no duplicates, so add its row id to the key.
        discriminator = when(F.size("shared") < col("size"), col("row_id"))
        candidates = self.sets.filter("prefix IS NOT NULL")
        keyed = work.written(
            candidates.select(
                "row_id",
                "doc_id",
                _hash_columns("shared", discriminator).alias("set_key"),
            )
        )
        representatives = keyed.groupBy("set_key").agg(
            F.min(_canonical_sort_key())["row_id"].alias("member")
        )
        copies = keyed.join(
            prepare_for_skew_join(representatives, "set_key"), "set_key"
        )
        self.copies = work.written(copies.select("row_id", "member"))

        distinct_sets = filter_by_row_ids(
            candidates, self.copies.filter("row_id = member").select("row_id")
        )
        self.members = work.written(
            distinct_sets.select(
                col("row_id").alias("member"),
                _hash_columns("prefix", "size", F.size("shared")).alias("group"),
                F.size("shared").alias("n_shared"),
                *("size", "prefix", "bitmap"),
            )
        )
        groups = self.members.groupBy("group", "size", "n_shared", "prefix").agg(
            expr("min(member) leader")
        )
        self.postings = groups.select(
            "*", posexplode("prefix").alias("position", "shingle")
        ).selectExpr(
            "shingle", "group", "leader", "size", "n_shared - position AS rest"
        )

    def classes(self) -> DataFrame:
        """Return each row's ``row_id``, ``doc_id``, ``size`` and its component's canonical row (``first``)."""
        roots = connected_components(
            self._verified(self._hub_pairs()).select("one", "other"), self.work
        )
        cross_edges = self._verified(self._pairs_across(roots)).select("one", "other")
        roots = connected_components(
            cross_edges.union(roots), self.work
        ).withColumnRenamed("node", "member")

        rows = self.sets.select("row_id", "doc_id", "size")
        labeled = rows.join(self.copies, "row_id").join(roots, "member", "left")
        labeled = labeled.withColumn("root", coalesce("root", "member"))
        representatives = prepare_for_skew_join(
            labeled.groupBy("root").agg(F.min(_canonical_sort_key()).alias("first")),
            "root",
        )
        rows = rows.join(
            labeled.join(representatives, "root").select("row_id", "first"),
            "row_id",
            "left",
        )
        return rows.withColumn("first", coalesce("first", _canonical_sort_key()))

    def links(self) -> DataFrame:
        """Return all matching pairs, as described in ``find_similar_pairs``."""
        empty_roots = self.sets.sparkSession.range(0).selectExpr(
            "id AS node", "id AS root"
        )
        identical_pairs = self.copies.filter("row_id != member").withColumn(
            "jaccard", lit(1.0)
        )
        matches = self._verified(self._pairs_across(empty_roots)).union(identical_pairs)
        for side in ("one", "other"):
            matches = matches.join(
                self.sets.selectExpr(f"row_id AS {side}", f"doc_id AS {side}_id"), side
            )
        return matches.selectExpr(
            "least(one_id, other_id) AS doc_id",
            "greatest(one_id, other_id) AS other_id",
            "jaccard",
        )

    def _hub_pairs(self) -> DataFrame:
        """Pair each member with its group's leader and with the leader of each prefix shingle's hub.

        A shingle's hub is the group with the largest fraction of its set remaining from that shingle onward.
        """
        hub_sort_key = struct(
            (-col("rest") / col("size")).alias("lack"), "leader", "size", "rest"
        )
        hubs = self.postings.groupBy("shingle").agg(F.min(hub_sort_key).alias("b"))
        postings = self.postings.select(
            "shingle", "group", struct("leader", "size", "rest").alias("a")
        )
        with_hubs = postings.join(
            prepare_for_skew_join(hubs, "shingle").hint("merge"), "shingle"
        )
        candidate = when(self._may_overlap("a.", "b."), col("b.leader")).otherwise(
            col("a.leader")
        )
        candidates = with_hubs.select("group", candidate.alias("other")).distinct()
        pairs = self.members.join(candidates.hint("merge"), "group")
        return pairs.selectExpr("member AS one", "other").filter("one != other")

    def _pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate member pairs, excluding those that ``roots`` assigns to the same component."""
        members = self.members.join(
            roots.withColumnRenamed("node", "member"), "member", "left"
        )
        bitmap_exprs = [
            f"bitmap[{i}] AS {name}"
            for names in (_BITMAP_AND_COLUMNS, _BITMAP_OR_COLUMNS)
            for i, name in enumerate(names)
        ]
        members = members.selectExpr(
            "member", "group", "coalesce(root, member) AS root", *bitmap_exprs
        )
        group_bitmaps = members.groupBy("group", "root").agg(
            *[bit_and(name).alias(name) for name in _BITMAP_AND_COLUMNS],
            *[bit_or(name).alias(name) for name in _BITMAP_OR_COLUMNS],
        )
        postings = self.postings.join(group_bitmaps.hint("merge"), "group")
        pairs = self._group_pairs(
            self.work.written(
                postings.join(
                    _find_cross_component_shingles(postings).hint("merge"), "shingle"
                )
            )
        )
        for side in "ab":
            side_members = members.select(
                _prefix_columns(
                    side,
                    "group",
                    "root",
                    "member",
                    *_BITMAP_AND_COLUMNS,
                    *_BITMAP_OR_COLUMNS,
                )
            )
            pairs = pairs.join(
                side_members.hint("merge"), [f"{side}_group", f"{side}_root"]
            )
        return pairs.filter(self._bitmaps_allow()).selectExpr(
            "a_member AS one", "b_member AS other"
        )

    def _group_pairs(self, postings: DataFrame) -> DataFrame:
        """Self-join ``postings`` and return the group pairs (``a``, ``b``) that pass all filters.

        Groups in a shingle's largest component are never joined to each other. Side ``a`` holds the smaller sets,
        where the shingle must occur early enough to allow a match even with a set of the same size.
        """
        group_columns = (
            "group",
            "root",
            "size",
            "rest",
            *_BITMAP_AND_COLUMNS,
            *_BITMAP_OR_COLUMNS,
        )
        size = col("size")
        smaller = postings.filter(
            self.similarity.allows(col("rest").cast("long"), 2 * size)
        )
        smaller = smaller.withColumns(
            {"from_largest": expr("root = largest"), "band": self.similarity.band(size)}
        )
        join_flags = expr(
            "explode(if(root = largest, array(false), array(false, true)))"
        )
        larger = postings.withColumn("from_largest", join_flags)
        larger = larger.withColumn(
            "band", explode(self.similarity.bands_of_partners(size))
        )

        join_keys = ["shingle", "from_largest", "band"]
        sides = smaller.select(
            *join_keys, *_prefix_columns("a", *group_columns)
        ), larger.select(*join_keys, *_prefix_columns("b", *group_columns))
        return (
            tiled_join(*sides, join_keys, self.work)
            .filter(
                "if(a_size = b_size, a_root < b_root, a_size < b_size AND a_root != b_root)"
            )
            .filter(self._may_overlap("a_", "b_") & self._bitmaps_allow())
            .select(
                [
                    f"{side}_{name}"
                    for side in "ab"
                    for name in ("group", "root", "size")
                ]
            )
            .distinct()
        )

    def _may_overlap(self, a: str, b: str) -> Column:
        """Build the positional filter for the groups with column prefixes ``a`` and ``b``.

        Assumes that the groups were joined on their first common shingle.
        """
        return self.similarity.allows(
            least(f"{a}rest", f"{b}rest"), expr(f"{a}size + {b}size")
        )

    def _bitmaps_allow(self) -> Column:
        """Check whether sides ``a`` and ``b`` can match, given the bitwise AND and OR of their members' bitmaps."""
        min_distance_sql = " + ".join(
            f"bit_count(a_{and_col} & ~b_{or_col} | b_{and_col} & ~a_{or_col})"
            for and_col, or_col in zip(_BITMAP_AND_COLUMNS, _BITMAP_OR_COLUMNS)
        )
        return self.similarity.allows(
            expr(f"(a_size + b_size - ({min_distance_sql})) div 2"),
            expr("a_size + b_size"),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``one``, ``other``) pairs that meet the threshold, with their ``jaccard`` similarity.

        Only the sets referenced by ``pairs`` are shuffled.
        """
        pairs = candidates = self.work.written(pairs)
        for side, id_col in (("a", "one"), ("b", "other")):
            candidate_sets = filter_by_row_ids(self.sets, candidates.select(id_col))
            side_sets = candidate_sets.select(
                col("row_id").alias(id_col), struct("size", "shared").alias(side)
            )
            pairs = pairs.join(side_sets.hint("merge"), id_col)
        overlaps = pairs.selectExpr(
            "one",
            "other",
            "a.size + b.size AS sizes",
            "size(array_intersect(a.shared, b.shared)) AS overlap",
        )
        matches = overlaps.filter(
            self.similarity.allows(col("overlap").cast("long"), col("sizes"))
        )
        return matches.selectExpr(
            "one", "other", "overlap / (sizes - overlap) AS jaccard"
        )


def _find_cross_component_shingles(postings: DataFrame) -> DataFrame:
    """Return each ``shingle`` that occurs in multiple components, with the ``largest`` of those components.

    A pair only needs to be joined on its first common shingle. Shingles with identical posting lists are
    therefore deduplicated to the first one, which has the most shingles remaining.
    """
    posting_hash = _hash_columns("group", "root")
    hash_aggs = {
        half: bit_xor(posting_hash[half]).alias(half) for half in ("half_0", "half_1")
    }
    by_component = postings.groupBy("shingle", "root").agg(
        count("*").alias("count"), F.sum("rest").alias("rest"), *hash_aggs.values()
    )
    by_shingle = by_component.groupBy("shingle").agg(
        expr("max(struct(count, root)).root AS largest"),
        count("*").alias("roots"),
        F.sum("rest").alias("rest"),
        *[bit_xor(half).alias(half) for half in hash_aggs],
    )
    by_posting_list = by_shingle.filter("roots > 1").groupBy(*hash_aggs)
    return by_posting_list.agg(
        *[max_by(name, "rest").alias(name) for name in ("shingle", "largest")]
    )


def _prefix_columns(side: str, *names: str) -> list[Column]:
    return [col(name).alias(f"{side}_{name}") for name in names]


def _canonical_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_id")


def _hash_columns(*columns: Column | str) -> Column:
    """Return a 128-bit hash of ``columns`` as a struct of two longs."""
    return struct(
        *[xxhash64(lit(seed), *columns).alias(f"half_{seed}") for seed in (0, 1)]
    )


def _build_prefix_sets(shards: Shards, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle's document frequency and use it to derive each row's prefix."""

    def extract_shingles(shard: pa.Table) -> np.ndarray:
        return compute_shingle_sets(shard["text"], similarity.words)[0]

    def build_shard_sets(shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        shingles, offsets = compute_shingle_sets(shard["text"], similarity.words)
        counts = lookup_counts(shingles)
        sizes = np.diff(offsets)
        shared_in_prefix = similarity.prefix_sizes(sizes) - list_sums(
            counts == 1, offsets
        )
        column_values = {
            name: [None] * len(sizes) for name in ("shared", "prefix", "bitmap")
        }
        for row in np.flatnonzero(shared_in_prefix > 0).tolist():
            span = slice(offsets[row], offsets[row + 1])
            row_shingles = shingles[span].view(np.int64)
            is_shared = counts[span] > 1
            rarest_first = row_shingles[is_shared][
                np.argsort(counts[span][is_shared], kind="stable")
            ]
            bit_flips = np.bincount(
                row_shingles % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
            )
            column_values["shared"][row], column_values["prefix"][row] = (
                rarest_first,
                rarest_first[: shared_in_prefix[row]],
            )
            column_values["bitmap"][row] = np.packbits(bit_flips % 2).view(np.int64)
        columns = {
            name: pa.array(values, pa.list_(pa.int64()))
            for name, values in column_values.items()
        }
        return pa.table(
            {
                "row_id": shard["row_id"],
                "doc_id": shard["doc_id"],
                "size": sizes,
                **columns,
            }
        )

    return map_with_global_counts(
        shards,
        shards.sharding.text_bytes // _BYTES_PER_WORD,
        extract_shingles,
        build_shard_sets,
        _SHINGLE_SET_SCHEMA,
    )
