"""A conversation prefix trie, built from digests of fixed-length blocks of turns.

Conversations are split into blocks and grouped by the prefix digest at the end of each block. A distinct block with
no siblings cannot contain a branch, so it is kept as one trie segment whose turns all have the same members. Only
sibling blocks, which continue the same prefix differently, are exploded into single turns and regrouped. Parents,
children and totals are computed on segments, which are expanded into turns at the end.

There is no iteration over depth. Each node is owned by its member with the lowest id, and all nodes owned by its other
members are its descendants. A subtree's total is therefore the sum over the nodes its members own, minus the ancestors
that belong to its owner.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    posexplode,
    regexp_count,
    sort_array,
    struct,
)

from runrate.llm.corpus import arrow_schema
from runrate.operators.joins import Lookup, join_salted
from runrate.storage.workspace import materialise

# Turns per window partition, so that long conversations are processed in chunks.
STRETCH_TURNS = 4096

_ROOT_DIGEST = "named_struct('high', 0L, 'low', 0L)"
_IDS_PER_CHUNK = 1 << 14


def order_turns(conversations: DataFrame, *columns: Column) -> DataFrame:
    """Return `conv_id`, 1-based `depth` and `columns`, expressions over `role` and `text` that default to those two.

    A null `turn` sorts first, and a null role or text is treated as empty. Ties on `turn` are broken by role and text,
    and duplicate rows count as separate turns. Only tied rows have their text shuffled as part of the sort key.
    """
    rows = conversations.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
        "xxhash64(conv_id, turn) AS place",
    )
    ties = materialise(rows.groupBy("place").count().where("count > 1"))
    tie_break = expr("if(count > 1, struct(role, text), NULL) AS tie_break")
    projected = Lookup(ties, ties.count()).attach_to(rows, ["place"])
    projected = projected.select(
        "conv_id", "turn", tie_break, *columns or ("role", "text")
    )
    return _with_running_aggregate(
        projected, ["turn", "tie_break"], "sum", {"depth": "1"}
    ).drop("turn", "tie_break")


class PrefixTrie:
    """A prefix trie over a table with `conv_id`, `turn`, `role` and `text`, ordered by `order_turns`.

    Each distinct prefix of turns is a node, and the conversations that start with it are its members. `empty_convs`
    optionally lists additional conversations, by `conv_id`, that have no turns and so end at the root. Texts of any
    length are compared in full using 128-bit digests, and only `turns` rereads them. Rows with a null `conv_id` and
    extra columns are dropped. With no conversations the trie has no nodes, not even the root.
    """

    def __init__(
        self,
        conversations: DataFrame,
        empty_convs: DataFrame | None = None,
        block_turns: int = 4,
    ) -> None:
        if block_turns < 1:
            raise ValueError("a block needs at least one turn")
        self._conversations = conversations
        self._blocks = materialise(_blocks(conversations, block_turns))
        self._groups = materialise(_deduplicate_blocks(self._blocks))
        nonempty_ids = self._blocks.where("start = 0").select("conv_id")
        extra_ids = (
            nonempty_ids.limit(0)
            if empty_convs is None
            else empty_convs.selectExpr("bigint(conv_id) AS conv_id").dropna()
        )
        self._turnless = extra_ids.distinct().join(nonempty_ids, "conv_id", "anti")
        self._segments = materialise(
            self._count_children(nonempty_ids.union(self._turnless))
        )

    def nodes(self) -> DataFrame:
        """Return one row per node, keyed by its lowest member `conv_id` and its `depth`.

        `parent_conv_id` is null for the root. `n_convs` counts the members, `n_children` the children, and `n_leaves`
        the leaves of the subtree, which includes the node itself. `saved_tokens` is the saving from computing each
        subtree node only once: the `n_words` of its last turn times `n_convs - 1`, summed over the subtree.
        """
        segment_metrics = self._segments.selectExpr(
            "*",
            "(n_convs - 1) * aggregate(words, 0L, (total, n) -> total + n) AS saved",
            "bigint(n_children = 0) AS leaves",
        )
        owner_totals = segment_metrics.groupBy("conv_id").agg(
            F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")
        )
        parents = self._segments.selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        segments = _with_running_aggregate(
            join_salted(segment_metrics, parents, ["parent"]),
            ["start"],
            "sum",
            {"saved_so_far": "saved"},
        )
        remaining_savings_sql = "(n_convs - 1) * aggregate(slice(words, step + 1, size(words)), 0L, (total, n) -> total + n)"
        return (
            segments.join(self._members_totals(owner_totals), "node")
            .select("*", posexplode("words").alias("step", "n_words"))
            .selectExpr(
                "conv_id",
                "start + step + 1 AS depth",
                "if(step = 0, parent_conv_id, conv_id) AS parent_conv_id",
                "n_convs",
                "if(step + 1 < size(words), 1, n_children) AS n_children",
                "members_leaves AS n_leaves",
                f"members_saved - saved_so_far + {remaining_savings_sql} AS saved_tokens",
                "bigint(n_words) AS n_words",
            )
        )

    def turns(self) -> DataFrame:
        """Return the `role` and `text` of each non-root node's last turn, keyed by `conv_id` and `depth`.

        A shared turn appears once. Together with `nodes` and `ends`, this is enough to reconstruct every conversation.
        """
        depths_sql = "explode(sequence(start + 1, start + size(words))) AS depth"
        node_keys = self._segments.selectExpr("conv_id", depths_sql)
        return order_turns(self._conversations).join(
            node_keys, ["conv_id", "depth"], "semi"
        )

    def ends(self) -> DataFrame:
        """Return each conversation's id as `member`, with the `conv_id` and `depth` of its terminal node."""
        terminal_nodes = self._blocks.groupBy(col("conv_id").alias("member")).agg(
            max_by("exit", "start").alias("node")
        )
        return (
            materialise(
                terminal_nodes.union(self._turnless.selectExpr("conv_id", _ROOT_DIGEST))
            )
            .transform(join_salted, self._segments, ["node"], "inner")
            .selectExpr("member", "conv_id", "start + size(words) AS depth")
        )

    def _count_children(self, members: DataFrame) -> DataFrame:
        """Return the segments with member counts and `n_children`. The root is included as a turn with no words."""
        aggregations = {"conv_id": "min(conv_id)", "n_convs": "sum(n_convs)"}
        root = members.selectExpr(
            f"{_ROOT_DIGEST} AS node",
            "-1L AS start",
            "array(0) AS words",
            "min(conv_id) AS conv_id",
            "count(*) AS n_convs",
        )
        descendants = _segments(
            self._groups, ["parent", "start", "words"], aggregations
        )
        child_counts = descendants.groupBy(col("parent").alias("node")).agg(
            F.count("*").alias("n_children")
        )
        segments = descendants.unionByName(
            root.where("n_convs > 0"), allowMissingColumns=True
        )
        return segments.join(child_counts, "node", "left").fillna(0, ["n_children"])

    def _members_totals(self, owner_totals: DataFrame) -> DataFrame:
        """Sum `owner_totals` over each segment's members. As with member counts, this aggregates by block first."""
        aggregations = {"saved": "sum(saved)", "leaves": "sum(leaves)"}
        members = join_salted(
            self._blocks.select("conv_id", "exit"), owner_totals, ["conv_id"], "inner"
        )
        groups = self._groups.join(
            members.groupBy("exit").agg(*_to_aliased_columns(aggregations)), "exit"
        )
        totals = _segments(groups, [], aggregations).union(
            owner_totals.select(expr(_ROOT_DIGEST), *_to_aliased_columns(aggregations))
        )
        return totals.toDF("node", "members_saved", "members_leaves")


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Compute `ends_sha256` per node of `PrefixTrie.ends`: the SHA-256 of the sorted, comma-joined ids that end there.

    The ids are sorted and serialised in bounded chunks across the cluster. SHA-256 cannot be parallelised, so each
    node's chunks are then streamed in order through one hasher, without holding them all in memory.
    """
    ids = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    ).alias("ids")
    chunks = ends.groupBy(
        "conv_id", "depth", expr(f"member DIV {_IDS_PER_CHUNK} AS chunk")
    ).agg(ids)
    schema = "conv_id long, depth long, ends_sha256 string"
    batch_schema = arrow_schema(schema)

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), node_chunks in groupby(
            rows, itemgetter("conv_id", "depth")
        ):
            hasher = hashlib.sha256(next(node_chunks)["ids"].encode())
            for chunk in node_chunks:
                hasher.update(f",{chunk['ids']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    def iter_digest_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, batch_schema)

    sorted_chunks = chunks.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "chunk"
    )
    return sorted_chunks.mapInArrow(iter_digest_batches, schema)


def _blocks(conversations: DataFrame, block_turns: int) -> DataFrame:
    """Split conversations into blocks, each with its `start`, its `entry` and `exit` prefix digests, and its turns.

    Turns are stored as word counts (`words`) and the two halves of their depth-keyed hashes (`highs` and `lows`). A
    prefix digest is the XOR of these hashes, so it can be computed as a running aggregate over the blocks.
    """
    turn_columns = (
        expr("xxhash64(1, role, text) AS first_hash"),
        expr("xxhash64(2, role, text) AS second_hash"),
        regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    keyed_hashes = (
        "xxhash64(depth, first_hash, second_hash) AS high",
        "xxhash64(second_hash, first_hash, depth) AS low",
    )
    blocks = materialise(
        order_turns(conversations, *turn_columns)
        .groupBy(
            "conv_id", expr(f"(depth - 1) DIV {block_turns} * {block_turns} AS start")
        )
        .agg(
            sort_array(
                collect_list(struct("depth", *map(expr, keyed_hashes), "words"))
            ).alias("turns")
        )
        .selectExpr(
            "conv_id",
            "start",
            "turns.high AS highs",
            "turns.low AS lows",
            "turns.words AS words",
        )
    )
    return (
        _with_running_aggregate(
            blocks,
            ["start"],
            "bit_xor",
            {
                "high": _xor_hashes_sql("0L", "highs"),
                "low": _xor_hashes_sql("0L", "lows"),
            },
        )
        .selectExpr(*blocks.columns, "struct(high, low) AS exit")
        .withColumn("entry", _xor_turn_hashes("exit", "size(words)"))
    )


def _xor_turn_hashes(digest: str, count: str) -> Column:
    """XOR a block's first `count` turn hashes into a digest. XOR is its own inverse, so this adds or removes them."""
    halves = {
        half: _xor_hashes_sql(f"{digest}.{half}", f"slice({half}s, 1, {count})")
        for half in ("high", "low")
    }
    return struct(*_to_aliased_columns(halves))


def _xor_hashes_sql(first: str, hashes: str) -> str:
    return f"aggregate({hashes}, {first}, (total, hash) -> total ^ hash)"


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return distinct blocks with their owner and member count. `has_siblings` flags those sharing an entry prefix."""
    member_aggs = _to_aliased_columns(
        {"conv_id": "min(conv_id)", "n_convs": "count(*)"}
    )
    groups = materialise(
        blocks.groupBy("start", "entry", "exit", "highs", "lows", "words").agg(
            *member_aggs
        )
    )
    branching_prefixes = groups.groupBy("entry").count().where("count > 1")
    return join_salted(groups, branching_prefixes, ["entry"]).selectExpr(
        *groups.columns, "count IS NOT NULL AS has_siblings"
    )


def _segments(
    groups: DataFrame, extra_keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Convert distinct blocks to segments ending at a `node`. Only sibling blocks are split and regrouped by turn."""
    block_segments = groups.where("NOT has_siblings").selectExpr(
        "*", "exit AS node", "entry AS parent"
    )
    turn_segments = (
        groups.where("has_siblings")
        .select("*", posexplode("words").alias("step", "n_words"))
        .withColumns(
            {
                "parent": _xor_turn_hashes("entry", "step"),
                "node": _xor_turn_hashes("entry", "step + 1"),
            }
        )
        .withColumns({"start": expr("start + step"), "words": array("n_words")})
        .groupBy("node", *extra_keys)
        .agg(*_to_aliased_columns(aggregations))
    )
    return block_segments.select(*turn_segments.columns).union(turn_segments)


def _with_running_aggregate(
    rows: DataFrame, order_by: Sequence[str], agg_func: str, values: Mapping[str, str]
) -> DataFrame:
    """Add the running `sum` or `bit_xor` of `values` within each conversation. `rows` is read twice.

    Rows are sorted within chunks of the first `order_by` column. Only the chunk totals are partitioned by conversation.
    """
    chunk_keys = ["conv_id", "stretch"]
    rows = rows.withColumn(
        "stretch", expr(f"coalesce({order_by[0]} DIV {STRETCH_TURNS}, {-(2**63)})")
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        rows.groupBy(*chunk_keys)
        .agg(
            *_to_aliased_columns(
                {name: f"{agg_func}({value})" for name, value in values.items()}
            )
        )
        .withColumns(
            {
                name: call_function(agg_func, name).over(preceding_window)
                for name in values
            }
        )
        .dropna()
    )
    # A chunk's offset row has a null `is_own`, so it sorts first and seeds the running aggregate.
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy("is_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.select("*", lit(True).alias("is_own"), *_to_aliased_columns(values))
        .unionByName(chunk_offsets, allowMissingColumns=True)
        .withColumns(
            {
                name: call_function(agg_func, name).over(running_window)
                for name in values
            }
        )
        .where("is_own")
        .drop("is_own", "stretch")
    )


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(expression).alias(name) for name, expression in expressions.items()]
