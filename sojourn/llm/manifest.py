"""Merkle manifests: a single root digest for a dataset and a short inclusion proof for each row.

Each row is a leaf. The leaves of each partition (``part``), such as a language, form a tree ordered by id.
The partition roots, or *subroots*, form a top-level tree. Each parent is the SHA-256 of its children's
concatenated hex digests, even when the last group of a level is incomplete, up to a single root.

Leaves are split into aligned blocks, each a whole subtree. A task streams a block through a
``MerkleFrontier``. Block roots are processed the same way in the next tier, where a root's witness (its
Merkle proof) completes the witness of every leaf below it. Only digests are shuffled, tasks process one
block at a time, and leaf witnesses are neither stored nor shuffled. Block roots are persisted, so
appending to a dataset rehashes only its incomplete blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from sojourn.llm.witnesses import MerkleFrontier, MerkleProof
from sojourn.operators.scaling import (
    hash_salt,
    join_lookup,
    prepare_for_skew_join,
    with_positions,
)
from sojourn.scratch import Workspace, workspace, written

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEAF_ORDER = ["doc_id", "node"]


@dataclass(frozen=True)
class TreeShape:
    """Children per node (``arity``) and levels per block (``block_height``). Block height doesn't affect digests."""

    arity: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "A node needs room for two children, and a block one level at least."
            )

    def block_of(self, position_col: str) -> Column:
        """Return the index of the block containing the position in ``position_col``."""
        return expr(f"{position_col} div {self.arity**self.block_height}")

    def stream(self, block: pa.Table, witnesses: Sequence[MerkleProof | None]) -> str:
        """Compute the root of a block's sorted nodes, extending their ``witnesses`` in place.

        An incomplete first block is the entire tree. Later blocks must be hashed up to the full block height.
        """
        frontier = MerkleFrontier(self.arity)
        for digest, witness in zip(block["node"].to_pylist(), witnesses):
            frontier.append(digest, witness)
        return frontier.close(self.block_height if block["block"][0].as_py() else 0)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's ``fields``, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """Recompute the root from a ``leaf`` and the sibling digests in its ``witness``. A null leaf returns null."""
    return aggregate(
        witness,
        leaf,
        lambda node, level: sha2(concat(level.before, node, level.after), 256),
    )


def witness_digest(witness: Column | str) -> Column:
    """Return the SHA-256 of all sibling digests in a ``witness``, ordered by level and then left to right."""
    return sha2(
        array_join(
            transform(witness, lambda level: concat(level.before, level.after)), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest stored at ``path``, with one row per leaf plus each block's root and that root's witness."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        partition_col: str = "lang",
        shape: TreeShape = TreeShape(),
    ) -> "Manifest":
        """Write a manifest covering the full values of ``fields`` in ``docs``. Fails if one exists at ``path``.

        Partitions and leaves are sorted in ascending order, with strings compared by UTF-8 bytes. Null is a
        valid partition value or id and sorts first. Null and empty fields hash differently. Ties on ``doc_id``
        are broken by digest, and each duplicate row gets its own leaf. Other columns are ignored, regardless
        of name. Empty input produces a manifest with no leaves or root.
        """
        manifest = cls(docs.sparkSession, path)
        with workspace(manifest.spark) as work:
            digests = work.written(_compute_leaf_digests(docs, fields, partition_col))
            _with_zero_based_positions(digests, ["part"], _LEAF_ORDER).write.parquet(
                f"{path}/leaves"
            )
        manifest._complete(
            _MerkleTreeBuilder(shape).roots(manifest._table("leaves"), ["part"]),
            fields,
            partition_col,
            shape,
        )
        return manifest

    def extended(self, docs: DataFrame, path: str) -> "Manifest":
        """Write a new manifest to ``path`` that covers both the existing rows and ``docs``.

        Equivalent to calling ``write`` on all rows, but doesn't need the original texts. In each partition,
        leaves before the first new leaf keep their positions and the roots of their complete blocks are reused,
        so adding increasing ids is a simple append. A row already in the manifest gets an additional leaf, and
        empty input produces a copy. This manifest is not modified.
        """
        fields, partition_col, shape = self._settings()
        manifest = Manifest(self.spark, path)
        sort_key = struct(*_LEAF_ORDER)

        def join_on_part(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            return join_lookup(df, lookup_df, ["part"], hash_salt("position"), "left")

        with workspace(self.spark) as work:
            added = work.written(_compute_leaf_digests(docs, fields, partition_col))
            first_added = work.written(
                added.groupBy("part").agg(F.min(sort_key).alias("first_added"))
            )
            existing = join_on_part(self._table("leaves"), first_added)
            is_shifted = sort_key > col("first_added")
            leading_rows = (
                existing.filter(~is_shifted)
                .select("part")
                .union(first_added.select("part"))
            )
            start_offsets = work.written(
                leading_rows.groupBy("part").agg((count("*") - 1).alias("start"))
            )

            tail_leaves = work.written(
                existing.filter(is_shifted).select(added.columns).union(added)
            )
            tail_leaves = join_on_part(
                _with_zero_based_positions(tail_leaves, ["part"], _LEAF_ORDER),
                start_offsets,
            )
            unchanged = existing.filter(isnull("first_added") | ~is_shifted).select(
                *added.columns, "position"
            )
            unchanged.union(
                tail_leaves.selectExpr(*added.columns, "start + position")
            ).write.parquet(f"{path}/leaves")

            first_stale_block = shape.block_of("start")
            reused_roots = join_on_part(self._table("roots"), start_offsets).filter(
                isnull("start") | (col("position") < first_stale_block)
            )
            leaves_to_rehash = join_on_part(
                manifest._table("leaves"), start_offsets
            ).filter(shape.block_of("position") >= first_stale_block)
            roots = (
                _MerkleTreeBuilder(shape)
                .roots(leaves_to_rehash, ["part"])
                .unionByName(reused_roots.drop("start"))
            )
            manifest._complete(roots, fields, partition_col, shape)
        return manifest

    def root(self) -> str | None:
        """Return the dataset's Merkle root, or ``None`` if it is empty."""
        return self._table("blocks").agg(F.max("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return an inclusion proof for each row.

        Columns are ``doc_id``, ``part``, ``position`` within the partition, ``leaf``, ``witness``, ``subroot``
        and ``root``.
        """
        return self._proofs(self._table("leaves"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with the root recomputed from ``docs`` (``folded_root``) and a ``verified`` flag.

        If several rows share a leaf's ``doc_id``, an unchanged row takes precedence. If no row has that id,
        ``folded_root`` is null and verification fails. See ``unlisted`` for rows missing from the manifest.
        """
        digests = written(
            docs.select(struct("doc_id").alias("id"), self._leaf_digest().alias("node"))
        )
        exact_lookup = prepare_for_skew_join(digests.distinct(), "id").withColumn(
            "claimed", col("node")
        )
        fallback_lookup = prepare_for_skew_join(
            digests.groupBy("id").agg(F.min("node").alias("other")), "id"
        )
        leaves = self._table("leaves").withColumn("id", struct("doc_id"))
        leaves = leaves.join(exact_lookup.hint("merge"), ["id", "node"], "left").join(
            fallback_lookup.hint("merge"), "id", "left"
        )
        return (
            self._proofs(
                leaves.withColumn("claimed", coalesce("claimed", "other")).drop(
                    "id", "other"
                )
            )
            .withColumn("folded_root", folded_root("claimed", "witness"))
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("claimed")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for rows in ``docs`` added or changed since the manifest was written."""
        known_leaves = self._table("leaves").select(col("node").alias("leaf"))
        return docs.select("doc_id", self._leaf_digest().alias("leaf")).join(
            known_leaves, "leaf", "left_anti"
        )

    def _complete(
        self,
        roots: DataFrame,
        fields: Sequence[str],
        partition_col: str,
        shape: TreeShape,
    ) -> None:
        """Write the leaf block ``roots`` and their witnesses. Settings are written last, as a commit marker."""
        roots.write.parquet(f"{self.path}/roots")
        builder = _MerkleTreeBuilder(shape)
        with workspace(self.spark) as work:
            blocks = builder.blocks(
                self._table("roots"),
                ["part"],
                lambda subroots: builder.crown(subroots, work),
                work,
            )
            blocks.write.parquet(f"{self.path}/blocks")
        settings = pa.Table.from_pylist(
            [{"fields": list(fields), "part_by": partition_col, **asdict(shape)}]
        )
        self.spark.createDataFrame(settings).write.parquet(f"{self.path}/settings")

    def _proofs(self, leaves: DataFrame) -> DataFrame:
        *_, shape = self._settings()
        proofs = _MerkleTreeBuilder(shape).witnessed(
            leaves, ["part"], self._table("blocks")
        )
        return proofs.withColumn("part", col("part.name")).withColumnRenamed(
            "node", "leaf"
        )

    def _leaf_digest(self) -> Column:
        fields, *_ = self._settings()
        return leaf_digest(fields)

    def _settings(self) -> tuple[list[str], str, TreeShape]:
        settings = self._table("settings").first()
        return (
            settings.fields,
            settings.part_by,
            TreeShape(settings.arity, settings.block_height),
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


@dataclass(frozen=True)
class _MerkleTreeBuilder:
    """Builds Merkle trees from *nodes*: rows with their tree's ``keys``, a ``position`` and a ``node`` digest."""

    shape: TreeShape

    def roots(self, nodes: DataFrame, keys: list[str]) -> DataFrame:
        """Compute the root of each block of ``nodes`` and return the roots as the next tier's nodes."""
        shape = self.shape
        block_nodes = self._blocked(nodes.select(*keys, "position", "node"))

        def compute_block_root(block: pa.Table) -> pa.Table:
            root = shape.stream(block.sort_by("position"), [None] * len(block))
            return block.select([*keys, "block"])[:1].append_column(
                "node", pa.array([root])
            )

        roots = block_nodes.groupBy(*keys, "block").applyInArrow(
            compute_block_root, block_nodes.select(*keys, "block", "node").schema
        )
        return roots.withColumnRenamed("block", "position")

    def blocks(
        self,
        roots: DataFrame,
        keys: list[str],
        finalize: Callable[[DataFrame], DataFrame],
        work: Workspace,
    ) -> DataFrame:
        """Return each ``block`` in ``roots`` with its ``witness`` and the columns ``finalize`` adds to its tree's root."""
        if roots.agg(F.max("position")).first()[0]:
            roots = self.witnessed(
                roots,
                keys,
                self.blocks(
                    work.written(self.roots(roots, keys)), keys, finalize, work
                ),
            )
        else:
            roots = finalize(roots)
        return work.written(roots.withColumnRenamed("position", "block").drop("node"))

    def witnessed(
        self, nodes: DataFrame, keys: list[str], blocks: DataFrame
    ) -> DataFrame:
        """Return ``nodes`` with their full ``witness`` and the other columns inherited from their ``blocks``."""
        shape, node_columns = self.shape, nodes.columns
        inherited_schema = blocks.drop(*keys, "block").schema

        def add_witnesses(block: pa.Table, block_proof: pa.Table) -> pa.Table:
            block, witnesses = block.sort_by("position"), [
                [] for _ in range(len(block))
            ]
            shape.stream(block, witnesses)
            upper_levels = [
                (level["before"], level["after"])
                for level in block_proof["witness"][0].as_py()
            ]
            new_columns = {
                name: pa.repeat(block_proof[name][0], len(block))
                for name in inherited_schema.names
                if name != "witness"
            }
            new_columns["witness"] = pa.array(
                [witness + upper_levels for witness in witnesses],
                block_proof["witness"].type,
            )
            return pa.table({name: block[name] for name in node_columns} | new_columns)

        cogrouped = (
            self._blocked(nodes)
            .groupBy(*keys, "block")
            .cogroup(blocks.groupBy(*keys, "block"))
        )
        return cogrouped.applyInArrow(
            add_witnesses, StructType([*nodes.schema, *inherited_schema])
        )

    def crown(self, subroots: DataFrame, work: Workspace) -> DataFrame:
        """Build the top-level tree and return each partition root with its ``witness`` and the overall ``root``."""

        def finalize_root(root_df: DataFrame) -> DataFrame:
            empty_witness = array().cast("array<struct<before string, after string>>")
            return root_df.withColumns({"witness": empty_witness, "root": col("node")})

        nodes = work.written(
            _with_zero_based_positions(subroots.drop("position"), [], ["part"])
        )
        proofs = self.witnessed(
            nodes,
            [],
            self.blocks(work.written(self.roots(nodes, [])), [], finalize_root, work),
        )
        return proofs.withColumns(
            {"subroot": col("node"), "position": lit(0).cast("long")}
        )

    def _blocked(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", self.shape.block_of("position"))


def _compute_leaf_digests(
    docs: DataFrame, fields: Sequence[str], partition_col: str
) -> DataFrame:
    """Compute each row's leaf digest. The partition value is wrapped in a struct to make joins null-safe."""
    part = struct(col(partition_col).alias("name")).alias("part")
    return docs.select(part, "doc_id", leaf_digest(fields).alias("node"))


def _with_zero_based_positions(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    return with_positions(df, keys, order_by).withColumn(
        "position", col("position") - 1
    )
