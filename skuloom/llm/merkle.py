"""Merkle manifest of a dataset: a single root hash and an inclusion proof for every row.

Each partition of the dataset (by language by default) has a tree over its rows ordered by id, and
a top-level tree combines the partition subroots. Digests are lowercase hexadecimal SHA-256, and a
node's digest is the hash of its children's concatenated digests.

Trees are built bottom-up with one aggregation per level. Proofs are built by pointer jumping: each
node points to an ancestor and stores the sibling digests along that path, and a self-join appends
the ancestor's own path, doubling the distance. A tree of height h needs log2(h) such joins.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.files import HadoopFileSystem
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.operators.sequences import number_rows
from skuloom.operators.skew import semi_join, join_lookup, anti_join
from skuloom.scratch import materialize, materialize_with_cleanup, scratch_scope

FAN_OUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Proof step from the child at index `seat` to its parent, whose children have `digests`. A single
# node that is promoted without hashing, to keep all leaves at the same depth, adds no step.
_PROOF_STEP_EXPR = """filter(array(named_struct(
    'before', concat_ws('', slice(digests, 1, seat)),
    'after', concat_ws('', slice(digests, seat + 2, size(digests))))), _ -> hashed)"""

# Number of salted copies of an ancestor in the join with its descendants, limiting skew on both sides.
_NUM_SALTS_EXPR = "ceil(sqrt({leaves}) / 8)"


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row's values, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in columns)
    prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root by hashing a leaf with the ``before`` and ``after`` siblings of each step."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree's ``leaves`` and their ``parents``, with each parent's path to the root.

    Sibling leaves share that path, so it is stored once and leaf proofs are completed on demand.
    """

    leaves: DataFrame
    parents: DataFrame
    columns: Sequence[str] = LEAF_COLUMNS
    fan_out: int = FAN_OUT

    def root(self) -> str | None:
        """Return the root digest, or None if the dataset is empty."""
        row = self.parents.select("root").first()
        return row and row["root"]

    def rebuilt_root(self) -> str | None:
        """Recompute the root from the recorded leaves, ignoring the stored root. Reads no text.

        An inclusion proof shows that a row is in the dataset, but not that the manifest is complete.
        If the result matches the published root, no leaf was removed, inserted or reordered.
        """
        leaves = self.leaves.selectExpr(
            "node.tree AS part", "node.place AS run", "seat", "leaf"
        )
        with scratch_scope(leaves.sparkSession):
            _, levels = _build_trees(leaves, ["run", "seat", "leaf"], self.fan_out)
            row = levels[-1].select("digest").first()
        return row and row["digest"]

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each dataset row."""
        return self._at_root(self.leaves)

    def verify(self, docs: DataFrame, root: str | None = None) -> DataFrame:
        """Verify each row of ``docs`` against the proof recorded for its ``doc_id``.

        Returns the columns of ``proofs`` plus ``found_leaf`` (the row's digest), ``folded_root``
        (the root computed from that digest and the proof) and ``verified`` (whether the roots match).
        If an id has several leaves, the one matching the row is used, or else the smallest. An
        unknown id gets nulls and fails verification. Ids are compared with null-safe equality.

        An attacker who can modify the rows may also be able to rewrite the manifest. Pass the
        published ``root`` to verify against it without having to trust the manifest.
        """
        actual = docs.select("doc_id", leaf_digest(self.columns).alias("found_leaf"))
        min_entry = "min(struct(leaf, node, seat))"
        by_leaf = aggregate_by(
            with_column_exprs(self.leaves, found_leaf="leaf"),
            ["found_leaf"],
            same=min_entry,
        )
        by_id = aggregate_by(self.leaves, ["doc_id"], named=min_entry)
        joined = join_lookup(
            join_lookup(actual, by_leaf, ["found_leaf"]), by_id, ["doc_id"]
        )
        entries = with_column_exprs(joined, entry="coalesce(same, named)")
        with_proofs = self._at_root(entries.select("doc_id", "found_leaf", "entry.*"))
        recomputed = with_proofs.withColumn(
            "folded_root", root_from_proof(F.col("found_leaf"), F.col("proof"))
        )
        root_matches = F.col("folded_root") == (
            F.col("root") if root is None else root.lower()
        )
        return recomputed.withColumn("verified", F.coalesce(root_matches, F.lit(False)))

    def absent_from(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with recorded rows missing from ``docs``, counted in ``n_rows``.

        Duplicate rows are counted, and id comparison is null-safe. A row that matches no leaf counts
        as modified and offsets one missing row of its id. An extra copy of a recorded row does not.
        """
        actual = materialize(
            docs.select("doc_id", leaf_digest(self.columns).alias("leaf"))
        )
        recorded = self.leaves.select("doc_id", "leaf")
        deltas = with_column_exprs(recorded, n_rows="1").union(
            with_column_exprs(actual, n_rows="-1")
        )
        missing = aggregate_by(deltas, ["doc_id", "leaf"], n_rows="sum(n_rows)").filter(
            "n_rows > 0"
        )
        modified = with_column_exprs(anti_join(actual, recorded, ["leaf"]), n_rows="-1")
        per_id = aggregate_by(
            missing.unionByName(modified), ["doc_id"], n_rows="sum(n_rows)"
        )
        return per_id.filter("n_rows > 0")

    def changes_since(self, older: Manifest) -> DataFrame:
        """Diff two releases without reading text, returning each changed ``doc_id`` and ``state``.

        The state is ``added`` if the id only gained rows, ``gone`` if it only lost rows, and
        ``altered`` otherwise. Duplicate rows are counted, and id comparison is null-safe.
        Partitions with an unchanged subroot are skipped.
        """
        if list(self.columns) != list(older.columns):
            raise ValueError("the two manifests hash different columns")
        current = with_column_exprs(self._leaves_apart_from(older), change="1")
        previous = with_column_exprs(older._leaves_apart_from(self), change="-1")
        net_changes = aggregate_by(
            current.union(previous), ["doc_id", "leaf"], change="sum(change)"
        )
        state = "IF(min(change) > 0, 'added', IF(max(change) < 0, 'gone', 'altered'))"
        return aggregate_by(net_changes.filter("change <> 0"), ["doc_id"], state=state)

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder, with ``manifest.json`` last as the commit marker."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.parents.write.parquet(f"{folder}/parents")
        config = {"columns": list(self.columns), "fan_out": self.fan_out}
        metadata = json.dumps({"root": self.root(), **config}, indent=1)
        HadoopFileSystem(self.leaves.sparkSession, folder).write_text(
            f"{folder}/manifest.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = json.loads(
            HadoopFileSystem(spark, folder).read_text(f"{folder}/manifest.json")
        )
        tables = (
            spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "parents")
        )
        return cls(*tables, metadata["columns"], int(metadata["fan_out"]))

    def _leaves_apart_from(self, other: Manifest) -> DataFrame:
        """Return the leaves whose subroot is missing from ``other`` or differs in row count."""
        own_counts, other_counts = (
            aggregate_by(manifest.parents, ["subroot"], n_rows="sum(size(digests))")
            for manifest in (self, other)
        )
        trees = self.parents.select("node.tree", "subroot").distinct()
        changed_trees = semi_join(
            trees,
            anti_join(own_counts, other_counts, ["subroot", "n_rows"]),
            ["subroot"],
        )
        leaves = self.leaves.select("doc_id", "leaf", "node.tree")
        return semi_join(leaves, materialize(changed_trees), ["tree"]).drop("tree")

    def _at_root(self, leaves: DataFrame) -> DataFrame:
        # Prevent a size-based broadcast: proof paths are many times larger in memory than on disk.
        joined = leaves.join(self.parents.hint("merge"), "node", "left")
        with_proofs = with_column_exprs(
            joined, proof=f"concat({_PROOF_STEP_EXPR}, proof)"
        )
        return with_proofs.drop("node", "seat", "digests", "hashed")


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    partition_col: str = "lang",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash each row's ``columns``, then build a tree per ``partition_col`` value and one on top.

    Consecutive nodes are grouped ``fan_out`` per parent (the last group may be smaller) until one
    node remains. A single leaf is its own subroot, and a single subroot is the root. Partitions are
    sorted by UTF-8 bytes and leaves by ``doc_id``, both nulls first, with ties broken by digest.

    Texts of any length are hashed in full, read once and never shuffled. Null is distinct from every
    value, including the empty string. Duplicate rows each get a leaf. Other columns are ignored, and
    empty input yields a manifest with no rows or root. No partition has to fit in a single task.
    """
    hashed = docs.select(
        F.col(partition_col).alias("part"), "doc_id", leaf_digest(columns).alias("leaf")
    )
    indexed_leaves, levels = _build_trees(
        materialize(hashed), ["doc_id", "leaf"], fan_out
    )

    def build_parents() -> DataFrame:
        leaf_parents = levels[0].selectExpr(
            "node", "children.digest AS digests", "hashed"
        )
        return leaf_parents.join(_build_proofs(levels[1:]).hint("merge"), "node")

    parent_key = _node_key_expr(1, f"place DIV {fan_out}")
    child_index = f"int(place % {fan_out})"
    leaves = indexed_leaves.selectExpr(
        "doc_id", "leaf", f"{parent_key} AS node", f"{child_index} AS seat"
    )
    return Manifest(
        leaves,
        materialize_with_cleanup(docs.sparkSession, build_parents),
        columns,
        fan_out,
    )


def _build_trees(
    leaves: DataFrame, order_by: list[str], fan_out: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the leaves with their ``tree`` and position (``place``), and all levels above them."""
    if fan_out < 2:
        raise ValueError("a node must have room for two children at least")
    ranked = number_rows(leaves, ["part", *order_by], first=0)
    trees = materialize(
        aggregate_by(ranked, ["part"], tree="min(row_no)", width="count(*)")
    )
    n_trees, max_width = trees.selectExpr("count(*)", "coalesce(max(width), 0)").first()
    indexed_leaves = with_column_exprs(
        join_lookup(ranked, trees, ["part"], "inner"), place="row_no - tree"
    )

    leaf_nodes = with_column_exprs(
        indexed_leaves, node=_node_key_expr(0, "place"), digest="leaf", leaves="1L"
    )
    lower_levels = _build_levels(
        with_column_exprs(leaf_nodes, subroot="string(NULL)"), max_width, fan_out
    )
    subroots = number_rows(lower_levels[-1].drop("place"), ["tree"], "place", first=0)
    subroot_nodes = with_column_exprs(
        subroots, tree="-1L", width=f"{n_trees}L", subroot="digest"
    )
    return indexed_leaves, [
        *lower_levels,
        *_build_levels(subroot_nodes, n_trees, fan_out),
    ]


def _node_key_expr(level: int, position_expr: str) -> str:
    return f"named_struct('tree', tree, 'level', {level}, 'place', {position_expr})"


def _build_levels(nodes: DataFrame, max_width: int, fan_out: int) -> list[DataFrame]:
    """Build one or more levels above ``nodes``, until each tree is reduced to a single node."""
    levels: list[DataFrame] = []
    while not levels or fan_out ** len(levels) < max_width:
        sibling_groups = aggregate_by(
            with_column_exprs(nodes, seat="place", place=f"place DIV {fan_out}"),
            ["tree", "width", "place"],
            children="sort_array(collect_list(struct(seat, node, digest, subroot, leaves)))",
            leaves="sum(leaves)",
        )
        parents = with_column_exprs(
            sibling_groups,
            node=_node_key_expr(len(levels) + 1, "place"),
            digest="IF(width > 1, sha2(concat_ws('', children.digest), 256), children[0].digest)",
            hashed="width > 1",
            width=f"(width - 1) DIV {fan_out} + 1",
            subroot="string(NULL)",
        )
        levels.append(nodes := materialize(parents))
    return levels


def _build_proofs(levels: list[DataFrame]) -> DataFrame:
    """Compute ``proof``, ``subroot`` and ``root`` for every child of a node in ``levels``."""
    inner_levels = (
        with_column_exprs(level, root="string(NULL)") for level in levels[:-1]
    )
    parents = reduce(
        DataFrame.unionByName,
        inner_levels,
        with_column_exprs(levels[-1], root="digest"),
    )
    children = parents.selectExpr(
        "*", "children.digest AS digests", "posexplode(children) AS (seat, child)"
    )
    pointers = children.selectExpr(
        "child.node",
        "node AS ancestor",
        f"{_NUM_SALTS_EXPR.format(leaves='leaves')} AS salts",
        f"{_NUM_SALTS_EXPR.format(leaves='child.leaves')} AS own_salts",
        f"{_PROOF_STEP_EXPR} AS proof",
        "child.subroot",
        "root",
    )
    distance = 1
    while distance < len(levels):
        pointers = _jump_pointers(materialize(pointers))
        distance = 2 * distance
    return pointers.select("node", "subroot", "root", "proof")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each pointer that has not reached the root to its ancestor's target."""
    pending = with_column_exprs(
        pointers.filter("root IS NULL"), salt="pmod(xxhash64(node), salts)"
    )
    ancestors = pointers.filter("node.level > 1 OR node.tree < 0").selectExpr(
        "node AS ancestor",
        "struct(ancestor, salts, proof, subroot, root) AS ahead",
        "explode(sequence(0L, own_salts - 1)) AS salt",
    )
    advanced = with_column_exprs(
        pending.join(ancestors.hint("merge"), ["ancestor", "salt"]),
        ancestor="ahead.ancestor",
        salts="ahead.salts",
        proof="concat(proof, ahead.proof)",
        subroot="coalesce(subroot, ahead.subroot)",
        root="ahead.root",
    )
    return advanced.drop("salt", "ahead").unionByName(
        pointers.filter("root IS NOT NULL")
    )
