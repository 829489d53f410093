"""A Merkle tree over the rows of a dataset, with an inclusion proof for every row (Merkle, CRYPTO 1987).

Each row is a leaf. Each logical partition of the dataset, such as a language, forms its own subtree, and the
subtree roots (subroots) form the top-level tree. A node's digest is the SHA-256 of its children's hex-encoded
digests. Levels are built by aggregation and stored as rows that reference their parents. A recursive CTE then
traverses from every leaf to the root, collecting sibling digests and using them to recompute the root from a
claimed leaf digest. Only built-in Spark expressions are used.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from haulmap.operators.lookup import Salting
from haulmap.operators.ordered import OrderedGroups
from haulmap.runtime.scratch import measured, release, releasing_shuffles, spill
from haulmap.sources import files

DIGEST_BYTES = 32
# Maximum tree depth for 64-bit positions. A node ID encodes its position and its level in a subtree or the top tree.
MAX_LEVELS = 64
# All proof paths converge on the root, which would skew the recursive join. Internal nodes are therefore replicated
# once per band of this many descendant leaves, so no join key covers more than one band.
BAND_LEAVES = 512
ROW_LIMIT_CONF = "spark.sql.cteRecursionRowLimit"
PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate size of the recursive query's full output relative to its anchor rows.
RECURSION_GROWTH_FACTOR = 16
MANIFEST_FILE = "_manifest.json"

_NODE_COLUMNS = (
    "node",
    "parent",
    "slot",
    "digest",
    "children",
    "first_leaf",
    "last_leaf",
    "key",
)
# Each step emits its siblings as a separate row of the leaf's proof. Accumulating the whole proof instead would
# reshuffle it at every level.
PROOF_PATH_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT first_leaf AS leaf_no, 0 AS step, parent, slot, claimed AS folded, X'' AS siblings,
           if(is_subroot, digest, NULL) AS subroot, struct(key, digest) AS leaf
    FROM {{claims}}
    UNION ALL
    SELECT leaf_no, step + 1, above.parent, above.slot,
           unhex(sha2(lower(hex(overlay(children PLACING folded FROM {DIGEST_BYTES} * climb.slot + 1))), 256)),
           overlay(children PLACING X'' FROM {DIGEST_BYTES} * climb.slot + 1 FOR {DIGEST_BYTES}),
           above.subroot, NULL
    FROM climb JOIN {{rungs}} AS above ON above.node = climb.parent AND above.band = leaf_no div {BAND_LEAVES}
)
SELECT leaf_no, step, siblings, subroot, leaf, if(parent IS NULL, folded, NULL) AS folded_root FROM climb
"""


def row_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as ``<byte length>:<string value>``, or ``-`` if null."""
    values = (col(f"`{name}`").cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return unhex(sha2(concat(*encoded), 256))


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a dataset whose rows are identified by ``key`` and hashed on ``fields``.

    ``nodes`` has one row per node: its ID (``node``), its ``parent``, its position under that parent (``slot``), its
    ``digest``, the concatenated digests of its ``children``, the leaf range it covers (``first_leaf`` to
    ``last_leaf``), ``is_subroot`` and, for leaves, the row's ``key`` wrapped in a struct.
    """

    nodes: DataFrame
    key: str
    fields: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``.

        Raises:
            FileNotFoundError: if the manifest is missing or only partially written.
        """
        if not (metadata := files.read_record(spark, f"{path}/{MANIFEST_FILE}")):
            raise FileNotFoundError(f"{path} holds no complete manifest")
        return cls(spark.read.parquet(path), metadata["key"], tuple(metadata["fields"]))

    def save(self, path: str) -> None:
        """Write the nodes as a new Parquet table, plus a small metadata file with the root digest for publishing."""
        self.nodes.write.parquet(path)
        metadata = {"root": self.root, "key": self.key, "fields": self.fields}
        files.write_record(self.nodes.sparkSession, f"{path}/{MANIFEST_FILE}", metadata)

    @cached_property
    def root(self) -> str | None:
        """The hex-encoded root digest, or ``None`` if the dataset is empty."""
        root_rows = self.nodes.where("parent IS NULL").select("digest").collect()
        return root_rows[0]["digest"].hex() if root_rows else None

    def audit(self, df: DataFrame | None = None) -> DataFrame:
        """Build an inclusion proof for every leaf and verify the current dataset, ``df``, against the root.

        Leaves are matched to rows by a null-safe key comparison. For duplicate keys, a row with the leaf's digest is
        preferred, falling back to the lowest digest. If ``df`` is omitted, each leaf's stored digest is used.

        Returns:
            One row per leaf with its key, ``leaf_no`` and these hex-encoded digests: ``leaf``, ``subroot``, ``root``,
            ``proof`` (an array of siblings, bottom-up) and ``folded_root`` (the root recomputed from the row's digest
            and the proof, or null if the row is missing). ``verified`` is true if ``folded_root`` equals ``root``.
        """
        spark = self.nodes.sparkSession
        leaves = self.nodes.where("children IS NULL")
        band_expr = f"explode(sequence(first_leaf div {BAND_LEAVES}, last_leaf div {BAND_LEAVES})) AS band"
        internal_nodes = self.nodes.where("children IS NOT NULL").selectExpr(
            band_expr,
            "node",
            "parent",
            "slot",
            "children",
            "if(is_subroot, digest, NULL) AS subroot",
        )
        with releasing_shuffles(spark):
            claims = (
                leaves.withColumn("claimed", col("digest"))
                if df is None
                else self._claims(leaves, df)
            )
            internal_nodes = spill(internal_nodes)
        with _recursive_query_conf(spark):
            proofs = spill(
                _collect_proofs(
                    spark.sql(PROOF_PATH_SQL, claims=claims, rungs=internal_nodes)
                )
            )
        release(claims, internal_nodes)
        root = lit(self.root).cast("string")
        return proofs.select(
            col("leaf.key.value").alias(self.key),
            "leaf_no",
            _hex("leaf.digest").alias("leaf"),
            _hex("subroot").alias("subroot"),
            root.alias("root"),
            flatten(transform("siblings", _split_digests)).alias("proof"),
            _hex("folded_root").alias("folded_root"),
            _hex("folded_root").eqNullSafe(root).alias("verified"),
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the key and digest (``leaf``) of each distinct row added or changed since the manifest was built."""
        unmatched = self._shown(df).join(
            self.nodes.select("digest").distinct(), "digest", "left_anti"
        )
        return unmatched.select(
            col("key.value").alias(self.key), _hex("digest").alias("leaf")
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.select(
            _null_safe_key(self.key).alias("key"),
            row_digest(self.fields).alias("digest"),
        ).distinct()

    def _claims(self, leaves: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize the leaves with their current row digests as ``claimed``. Only duplicate keys need a second join."""
        row_digests = spill(self._shown(df))
        salting = Salting.of(leaves, "key")
        by_key = spill(
            row_digests.groupBy("key").agg(
                F.min("digest").alias("claimed"), count("*").alias("n_versions")
            )
        )
        claims = salting.join(leaves, by_key, "node", "left")
        if not by_key.where("n_versions > 1").isEmpty():
            versions = salting.repeat(row_digests.withColumn("intact", col("digest")))
            claims = salting.deal(claims, "node").join(
                versions, ["key", "digest", "_salt"], "left"
            )
            claims = claims.withColumn("claimed", coalesce("intact", "claimed"))
        claims = spill(
            claims.select(
                "first_leaf", "parent", "slot", "claimed", "is_subroot", "digest", "key"
            )
        )
        release(row_digests, by_key)
        return claims


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    partition_col: str = "lang",
    fanout: int = 8,
) -> Manifest:
    """Build a Merkle tree by hashing ``fields`` of every row, including duplicates. Other columns are not read.

    Within each value of ``partition_col``, leaves are sorted by ``key``, then by digest. Every ``fanout`` consecutive
    nodes get a parent; the last group may be smaller, down to one node. This repeats until only the subroot remains,
    which may be a single leaf. The subroots, sorted by ``partition_col``, are combined into the root the same way.
    Nulls sort first. Bytes that are not valid UTF-8 are hashed unchanged.

    Raises:
        ValueError: if ``fanout`` is less than 2.
    """
    if fanout < 2:
        raise ValueError(f"a tree needs a fanout of 2 or more, not {fanout}")
    hashed = df.select(
        _null_safe_key(partition_col).alias("part"),
        _null_safe_key(key).alias("key"),
        row_digest(fields).alias("digest"),
    )
    with releasing_shuffles(df.sparkSession):
        hashed = spill(hashed)
        subtrees, subroots = _build_trees(_index_leaves(hashed), fanout, first_level=0)
        release(hashed)
        ranked = (
            OrderedGroups.of(subroots, [], ["first_leaf"])
            .with_totals(parts=lit(1))
            .rows
        )
        base_nodes = ranked.selectExpr(
            *_NODE_COLUMNS,
            "0L AS tree",
            "running_parts - 1 AS index",
            "total_parts AS width",
        )
        top_tree = DataFrame.union(
            *_build_trees(base_nodes, fanout, first_level=MAX_LEVELS)
        )
    in_subtree = col("node") % (2 * MAX_LEVELS) < MAX_LEVELS
    nodes = subtrees.withColumn("is_subroot", lit(False)).union(
        top_tree.withColumn("is_subroot", in_subtree)
    )
    return Manifest(nodes, key, tuple(fields))


def _index_leaves(hashed: DataFrame) -> DataFrame:
    """Index the rows globally and within each logical partition, which may span any number of tasks."""
    local_ranks = OrderedGroups.of(hashed, ["part"], ["key", "digest"]).with_totals(
        own=lit(1)
    )
    global_ranks = replace(
        local_ranks, group=(), order=("part", "running_own")
    ).with_totals(all=lit(1))
    return global_ranks.rows.selectExpr(
        "running_all - running_own AS tree",
        "running_own - 1 AS index",
        "total_own AS width",
        "running_all - 1 AS first_leaf",
        "running_all - 1 AS last_leaf",
        f"(running_all - 1) * {2 * MAX_LEVELS} AS node",
        "binary(NULL) AS children",
        "digest",
        "key",
    )


def _build_trees(
    base_nodes: DataFrame, fanout: int, first_level: int
) -> tuple[DataFrame, DataFrame]:
    """Build all trees bottom-up from ``base_nodes`` in parallel. Return the non-root nodes and the roots.

    At each level, a ``tree`` has ``width`` nodes with a zero-based ``index``. ``tree + index`` is unique across trees.
    """
    level, metrics = measured(base_nodes, spill, widest="coalesce(max(width), 0)")
    levels, max_width = [], metrics["widest"]
    while True:
        parent_expr = f"(tree + index div {fanout}) * {2 * MAX_LEVELS} + {first_level + len(levels) + 1}"
        parent_cols = {
            "parent": expr(f"if(width > 1, {parent_expr}, NULL)"),
            "slot": expr(f"int(index % {fanout})"),
        }
        levels.append(level.withColumns(parent_cols))
        if max_width <= 1:
            break
        level = spill(_build_parent_nodes(levels[-1].where("width > 1"), fanout))
        max_width = -(-max_width // fanout)
    nodes = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels
    )
    return nodes.where("width > 1").select(*_NODE_COLUMNS), nodes.where(
        "width = 1"
    ).select(*_NODE_COLUMNS)


def _build_parent_nodes(children: DataFrame, fanout: int) -> DataFrame:
    position_cols = (
        expr(f"index div {fanout} AS index"),
        expr(f"(width + {fanout - 1}) div {fanout} AS width"),
    )
    parents = children.groupBy(col("parent").alias("node"), "tree", *position_cols).agg(
        sort_array(collect_list(struct("slot", "digest")))["digest"].alias("children"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
    )
    children_hex = array_join(transform("children", _hex), "")
    return parents.withColumns(
        {"digest": unhex(sha2(children_hex, 256)), "children": unhex(children_hex)}
    )


def _collect_proofs(steps: DataFrame) -> DataFrame:
    """Aggregate to one row per leaf. Adjacent leaves share most siblings, so they are colocated to compress better."""
    banded = steps.withColumn("band", expr(f"leaf_no div {BAND_LEAVES}"))
    return (
        banded.repartition("band")
        .groupBy("band", "leaf_no")
        .agg(
            sort_array(
                collect_list(when(col("step") > 0, struct("step", "siblings")))
            ).alias("siblings"),
            *(
                any_value(name, True).alias(name)
                for name in ("leaf", "subroot", "folded_root")
            ),
        )
        .withColumn("siblings", col("siblings.siblings"))
    )


def _split_digests(joined: Column) -> Column:
    """Split concatenated binary digests into an array of hex strings."""
    placeholders = array_repeat(lit(0), (length(joined) / DIGEST_BYTES).cast("int"))
    return transform(
        placeholders,
        lambda _, i: _hex(substring(joined, i * DIGEST_BYTES + 1, DIGEST_BYTES)),
    )


def _hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))


def _null_safe_key(name: str) -> Column:
    """Wrap a column in a struct so it can be used as a null-safe join key."""
    return struct(col(f"`{name}`").alias("value"))


@contextmanager
def _recursive_query_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable Spark's recursive CTE row limit, which would abort the query at one million rows.

    Also reduce the advisory partition size, since Spark returns all steps in as many partitions as the first step had.
    """
    original_conf = {
        name: spark.conf.get(name) for name in (ROW_LIMIT_CONF, PARTITION_SIZE_CONF)
    }
    partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_conf[PARTITION_SIZE_CONF]
        )
    )
    spark.conf.set(ROW_LIMIT_CONF, -1)
    spark.conf.set(PARTITION_SIZE_CONF, 1 + partition_bytes // RECURSION_GROWTH_FACTOR)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
