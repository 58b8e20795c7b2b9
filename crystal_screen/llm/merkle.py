"""Merkle manifest for a dataset: a single root digest and an inclusion proof for each document.

Each row is a leaf. Within a group, such as a language, leaves are sorted by ``doc_id``. While a level has
multiple nodes, every ``fanout`` consecutive nodes (possibly fewer at the end, even just one) are hashed into
a parent. The last remaining node is the group's *subroot*. The subroots, sorted by group with null first,
are combined into the root in the same way. Digests are SHA-256, encoded as lowercase hex strings.

Only every ``stride``-th level is stored, as a *checkpoint*. Between two checkpoints the tree is partitioned
into aligned subtrees of ``fanout ** stride`` nodes. To extract proofs, each subtree is rebuilt from its
stored nodes, used to look up their siblings, and discarded. As a result, no task holds more than one
subtree at a time, and the leaf proofs, which are as large as the texts, are never shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.functions import sql
from crystal_screen.llm.corpus import HOT_KEY_ROWS
from crystal_screen.operators.ordering import with_positions
from crystal_screen.operators.skew import join_summary, salted_join
from crystal_screen.sources.commits import OutputFolder, atomic_overwrite
from crystal_screen.storage import Location, materialize, scratch_tables, write_table

_METADATA_FILE = "manifest.json"
# ``position`` is a node's index among the ``width`` nodes in its level of a ``tree``. A non-leaf node is
# the root of the subtree ``below``. The name of the tree of subroots cannot collide with any group's.
_NODES_SCHEMA = (
    "tree string, position bigint, width bigint, digest string, doc_id bigint,"
    " below struct<tree string, block bigint>"
)
_TOP_TREE = "'top'"
# Wrap the id in a struct to make the join key null-safe.
_ID_KEY = "named_struct('doc_id', bigint(doc_id)) AS id_key"
_PROOF_TYPE = "array<struct<slot int, siblings array<string>>>"
_DIGEST_PATTERN = r"\A[0-9a-f]{64}\z"


@dataclass(frozen=True)
class Layout:
    """Merkle tree configuration: the ``fields`` hashed into each leaf, the grouping column and the tree shape."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 8
    stride: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.stride < 1 or not self.fields:
            raise ValueError(
                "A manifest needs a field, a fanout of at least 2 and a stride of at least 1."
            )

    @property
    def span(self) -> int:
        return self.fanout**self.stride

    @property
    def leaf(self) -> str:
        """SQL expression for a row's digest. Each field is encoded as ``-`` if null, else ``<byte length>:<text>``."""
        values = (f"string(`{field}`)" for field in self.fields)
        encoded = (
            f"coalesce(octet_length({value}) || ':', '-'), coalesce({value}, '')"
            for value in values
        )
        return f"sha2(concat({', '.join(encoded)}), 256)"

    @property
    def subtree(self) -> str:
        return sql.struct(tree="tree", block=f"position DIV {self.span}")


def fold(leaf: str, proof: str) -> str:
    """Return a SQL expression that computes the root from a leaf digest and its proof, without the manifest."""
    children = "array_insert(step.siblings, step.slot + 1, node)"
    return f"if({leaf} IS NULL, NULL, aggregate({proof}, {leaf}, (node, step) -> sha2(array_join({children}, ''), 256)))"


def verify(
    docs: DataFrame, proofs: DataFrame, root: str, fields: Sequence[str] = Layout.fields
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf`` and ``verified``, which is true if one of ``proofs`` links it to the root.

    Intended for consumers who receive part of a dataset and trust only its published root. Malformed proofs are
    rejected. In particular, siblings must be valid digests; otherwise a text in the manifest that contains the
    digest of a forged row could be passed off as a list of child nodes. Proofs are evaluated map-side, so only
    digests are shuffled. Duplicate rows each get a result, other columns are ignored, and no row is verified
    if ``proofs`` is empty.
    """
    siblings_are_digests = (
        f"forall(step.siblings, sibling -> sibling RLIKE {sql.text(_DIGEST_PATTERN)})"
    )
    is_well_formed = f"forall(proof, step -> step.slot BETWEEN 0 AND size(step.siblings) AND {siblings_are_digests})"
    valid_proofs = proofs.filter(
        f"if({is_well_formed}, {fold('leaf', 'proof')}, NULL) = {sql.text(root)}"
    )
    verified_leaves = materialize(
        valid_proofs.selectExpr("leaf", "true AS verified").distinct()
    )
    rows = materialize(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{Layout(fields).leaf} AS leaf")
    )
    matched = salted_join(rows, verified_leaves, ["leaf"], hot_key_rows=HOT_KEY_ROWS)
    return matched.selectExpr("doc_id", "leaf", "verified IS NOT NULL AS verified")


def write_manifest(
    docs: DataFrame, output_dir: str, layout: Layout = Layout()
) -> "Manifest":
    """Build the Merkle tree over all rows and write its checkpoints, overwriting any existing manifest.

    Texts of any length are hashed map-side, so only digests are shuffled. Null is distinct from the empty
    string in every field and forms its own group. Null ids sort first, ties on id are broken by leaf digest,
    and duplicate rows each get their own leaf. Other columns are ignored, regardless of their names. Empty
    input produces a manifest without a root.
    """
    spark, checkpoints = docs.sparkSession, []
    with atomic_overwrite(spark, output_dir) as folder, scratch_tables() as store:

        def write_checkpoint(nodes: DataFrame) -> DataFrame:
            checkpoints.append(
                write_table(nodes, f"{folder}/checkpoint-{len(checkpoints)}")
            )
            return checkpoints[-1]

        def build_trees(rows: DataFrame, order_by: list[str]) -> DataFrame:
            """Build trees bottom-up from ``rows``, write every checkpoint below the roots, and return the roots."""
            nodes = write_checkpoint(
                with_positions(
                    store(rows), ["tree"], order_by, store
                ).withColumnRenamed("group_size", "width")
            )
            (max_width,) = nodes.selectExpr("coalesce(max(width), 0)").first()
            while (max_width := -(-max_width // layout.span)) > 1:
                nodes = write_checkpoint(_compute_subtree_roots(nodes, layout))
            return _compute_subtree_roots(nodes, layout)

        tree_expr = f"coalesce('=' || string(`{layout.group}`), '') AS tree"
        leaves = docs.selectExpr(
            tree_expr, "bigint(doc_id) AS doc_id", f"{layout.leaf} AS digest"
        )
        subroots = build_trees(leaves, ["doc_id", "digest"])
        root_row = write_checkpoint(
            build_trees(
                subroots.selectExpr(f"{_TOP_TREE} AS tree", "digest", "below"),
                ["below"],
            )
        ).first()
        metadata = {
            "root": root_row and root_row.digest,
            "n_checkpoints": len(checkpoints),
            "layout": asdict(layout),
        }
        Location(spark, f"{folder}/{_METADATA_FILE}").create_once(
            json.dumps(metadata, indent=2)
        )
    return Manifest(spark, output_dir)


class Manifest:
    """The latest committed manifest in a folder. ``checkpoints`` holds its stored levels, from the leaves up."""

    def __init__(self, spark: SparkSession, output_dir: str):
        folder = OutputFolder(spark, output_dir).current()
        metadata = json.loads(Location(spark, f"{folder}/{_METADATA_FILE}").read_text())
        self.root: str | None = metadata["root"]
        self.layout = Layout(**metadata["layout"])
        self.checkpoints = [
            spark.read.schema(_NODES_SCHEMA).parquet(f"{folder}/checkpoint-{index}")
            for index in range(metadata["n_checkpoints"])
        ]

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for all leaves, or only for ``doc_ids``.

        A proof has one step per level, from the leaf up: the node's ``siblings`` from left to right, and its own
        index (``slot``) among them. At the leaf level, only subtrees containing a requested id are rebuilt.
        """
        leaves = self.checkpoints[0]
        if doc_ids is None:
            return self._prove(leaves)
        id_keys = doc_ids.selectExpr(_ID_KEY, "true AS is_wanted").distinct()
        flagged = sql.add(
            self._join_by_id(leaves, id_keys), subtree=self.layout.subtree
        )
        subtree_leaves = flagged.join(
            flagged.filter("is_wanted").select("subtree").distinct(),
            "subtree",
            "left_semi",
        )
        return (
            self._prove(subtree_leaves, "is_wanted")
            .filter("is_wanted")
            .drop("is_wanted")
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Validate a copy of the dataset, returning all :meth:`proofs` with ``folded_root`` and ``verified`` added.

        For each leaf, the row of ``docs`` with the same id is rehashed and folded through the proof. It is verified
        if the result equals the root. If there is no such row, ``folded_root`` is null. If there are several, one
        matching the leaf is preferred, then the one with the smallest digest. See :meth:`unlisted` for added rows.
        """
        rows = materialize(docs.selectExpr(_ID_KEY, f"{self.layout.leaf} AS digest"))
        digests = rows.selectExpr("digest", "digest AS intact").distinct()
        matched = salted_join(
            self.checkpoints[0], digests, ["digest"], hot_key_rows=HOT_KEY_ROWS
        )
        matched = self._join_by_id(
            materialize(matched), sql.aggregate(rows, ["id_key"], least="min(digest)")
        )
        leaf_proofs = self._prove(
            sql.add(matched, presented="coalesce(intact, least)"), "presented"
        )
        folded = sql.with_columns_once(
            leaf_proofs, folded_root=fold("presented", "proof")
        ).drop("presented")
        return sql.add(folded, verified="folded_root <=> root")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of new or modified rows, i.e. those that match no stored leaf."""
        rows = docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"{self.layout.leaf} AS leaf"
        ).distinct()
        stored_leaves = self.checkpoints[0].selectExpr("digest AS leaf").distinct()
        return rows.join(stored_leaves, "leaf", "left_anti").select("doc_id", "leaf")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each ``doc_id`` that changed between two versions, with row counts ``n_added`` and ``n_removed``.

        A modified row counts as both added and removed. No documents are read, and subtrees common to both versions
        are pruned before leaves are compared. Null is treated as a regular id, and duplicate rows count separately.
        """
        if previous.layout != self.layout:
            raise ValueError("Only manifests of the same layout can be compared.")
        deltas = sql.add(self._leaves_unlike(previous), sign="1").union(
            sql.add(previous._leaves_unlike(self), sign="-1")
        )
        net_changes = sql.aggregate(
            deltas, ["doc_id", "digest"], net="sum(sign)"
        ).filter("net != 0")
        return sql.aggregate(
            net_changes,
            ["doc_id"],
            n_added="sum(greatest(net, 0))",
            n_removed="sum(greatest(-net, 0))",
        )

    def _leaves_unlike(self, other: "Manifest") -> DataFrame:
        """Return the ``doc_id`` and ``digest`` of leaves whose subtree root is different or missing in ``other``."""
        self_roots, other_roots = (
            manifest.checkpoints[1].select("below.*", "digest")
            for manifest in (self, other)
        )
        changed_subtrees = materialize(
            self_roots.join(other_roots, self_roots.columns, "left_anti").drop("digest")
        )
        leaves = sql.add(self.checkpoints[0], block=f"position DIV {self.layout.span}")
        return join_summary(
            leaves, changed_subtrees, ["tree", "block"], "left_semi"
        ).select("doc_id", "digest")

    @staticmethod
    def _join_by_id(leaves: DataFrame, lookup: DataFrame) -> DataFrame:
        return salted_join(
            leaves.selectExpr("*", _ID_KEY),
            lookup,
            ["id_key"],
            hot_key_rows=HOT_KEY_ROWS,
        )

    def _prove(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        """Build proofs top-down, so that each subtree is joined once to the proof suffix shared by all its nodes."""
        *inner_checkpoints, root_checkpoint = self.checkpoints[1:]
        parent_proofs = root_checkpoint.selectExpr(
            "*", "string(NULL) AS subroot", f"cast(array() AS {_PROOF_TYPE}) AS proof"
        )
        for nodes in reversed(inner_checkpoints):
            parent_proofs = _with_proofs(nodes, parent_proofs, self.layout, "below")
            parent_proofs = sql.add(
                parent_proofs,
                subroot=f"coalesce(subroot, if(below.tree = {_TOP_TREE}, NULL, digest))",
            )
        root_expr = f"string({sql.text(self.root) if self.root else 'NULL'}) AS root"
        leaf_proofs = _with_proofs(
            leaves, parent_proofs, self.layout, "doc_id", *extra_cols
        )
        return leaf_proofs.selectExpr(
            "doc_id", "digest AS leaf", "subroot", root_expr, "proof", *extra_cols
        )


def _rebuild_subtrees(
    nodes: DataFrame, layout: Layout, n_levels: int, *extra_cols: str
) -> DataFrame:
    """Return one row per aligned ``subtree``, with its sorted ``members`` and ``level_0`` to ``level_<n_levels>``.

    Once a whole tree is reduced to a single node, higher levels repeat that node unchanged.
    """
    member_struct = f"struct({', '.join(['position', 'digest', *extra_cols])})"
    partitioned = sql.add(nodes, subtree=layout.subtree).repartition("subtree")
    subtrees = sql.aggregate(
        partitioned,
        ["subtree"],
        width="max(width)",
        members=f"sort_array(collect_list({member_struct}))",
    )
    subtrees = sql.with_columns_once(subtrees, level_0="members.digest")
    for level in range(n_levels):
        children = f"level_{level}"
        parent = f"sha2(array_join(slice({children}, first, {layout.fanout}), ''), 256)"
        parents = f"transform(sequence(1, size({children}), {layout.fanout}), first -> {parent})"
        subtrees = sql.with_columns_once(
            subtrees,
            **{
                f"level_{level + 1}": f"if({_has_multiple_nodes(layout, level)}, {parents}, {children})"
            },
        )
    return subtrees


def _has_multiple_nodes(layout: Layout, level: int) -> str:
    """Return a SQL predicate for whether the tree has multiple nodes ``level`` levels above a checkpoint."""
    return f"width > {layout.fanout**level}"


def _compute_subtree_roots(nodes: DataFrame, layout: Layout) -> DataFrame:
    """Compute the root of each subtree. These roots form the next checkpoint."""
    return _rebuild_subtrees(nodes, layout, layout.stride).selectExpr(
        "subtree.tree AS tree",
        "subtree.block AS position",
        f"(width + {layout.span - 1}) DIV {layout.span} AS width",
        f"level_{layout.stride}[0] AS digest",
        "subtree AS below",
    )


def _with_proofs(
    nodes: DataFrame, parent_proofs: DataFrame, layout: Layout, *extra_cols: str
) -> DataFrame:
    """Return ``digest``, ``subroot`` and ``proof`` for a checkpoint's nodes, given those of the checkpoint above."""
    steps = []
    for level in range(layout.stride):
        slot = f"int(i DIV {layout.fanout**level} % {layout.fanout})"
        start = f"int(i DIV {layout.fanout ** (level + 1)} * {layout.fanout} + 1)"
        left = f"slice(level_{level}, {start}, {slot})"
        right = (
            f"slice(level_{level}, {start} + {slot} + 1, {layout.fanout - 1} - {slot})"
        )
        step = sql.struct(slot=slot, siblings=f"{left} || {right}")
        steps.append(
            f"if({_has_multiple_nodes(layout, level)}, array({step}), array())"
        )
    fields = {name: f"member.{name}" for name in ("digest", *extra_cols)}
    node_struct = sql.struct(**fields, proof=f"concat({', '.join(steps)}, upper_proof)")
    subtree_proofs = parent_proofs.selectExpr(
        "below AS subtree", "subroot", "proof AS upper_proof"
    )
    subtrees = _rebuild_subtrees(nodes, layout, layout.stride - 1, *extra_cols).join(
        subtree_proofs.hint("merge"), "subtree"
    )
    return subtrees.selectExpr(
        "subroot", f"inline(transform(members, (member, i) -> {node_struct}))"
    )
