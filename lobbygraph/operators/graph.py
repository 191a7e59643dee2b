"""Explicit vertex and edge tables, for inspection and for export to matrix tools.

Matching does not use these tables; it runs on the collapsed graph in ``bucket_graph``. All of
them preserve the ``queue`` column and require integer priorities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from lobbygraph.functions.text import vertex_label
from lobbygraph.operators.bucket_graph import (
    BUCKET_KEYS,
    BucketGraph,
    explode_buckets,
    attribute_name,
)
from lobbygraph.operators.walk import restart_bonus
from lobbygraph.plans.joins import skew_join, count_and_skew_join
from lobbygraph.plans.lineage import checkpoint, materialize
from lobbygraph.plans.ordering import (
    get_block_id,
    with_row_numbers,
    sum_aggregate,
    with_prefix_aggregates,
)
from lobbygraph.settings import DEFAULT_SETTINGS, PLAYER_KIND

DEFAULT_KINDS = tuple(DEFAULT_SETTINGS.kinds)


def player_label(priority: Column | str = "priority") -> Column:
    return vertex_label(
        lit(PLAYER_KIND), col(priority) if isinstance(priority, str) else priority
    )


def _bucket_label(graph: BucketGraph) -> Column:
    return vertex_label(graph.kind, col("bucket"))


def _memberships(players: DataFrame) -> DataFrame:
    return players.select("queue", "priority", explode_buckets())


def attribute_edges(
    players: DataFrame, kinds: Sequence[str] = DEFAULT_KINDS
) -> DataFrame:
    """Return edges in both directions between every player and each of its buckets."""
    player = (lit(PLAYER_KIND), col("priority"))
    bucket = (attribute_name(kinds), col("bucket"))

    def build_edge(src: tuple[Column, Column], dst: tuple[Column, Column]) -> Column:
        return struct(
            vertex_label(*src).alias("src"),
            vertex_label(*dst).alias("dst"),
            src[0].alias("src_kind"),
            dst[0].alias("dst_kind"),
            src[1].alias("src_id"),
        )

    edge_pair = array(build_edge(player, bucket), build_edge(bucket, player))
    return _memberships(players).select("queue", inline(edge_pair))


def adjacency(
    players: DataFrame, kinds: Sequence[str] = DEFAULT_KINDS, page_size: int = 1000
) -> DataFrame:
    """Return each vertex's ``degree`` and its ``neighbors``, in pages of at most ``page_size``.

    A bucket's players are sorted by priority, and a player's buckets by attribute name.
    """
    bucket_adjacency = _member_pages(players, page_size).select(
        "queue",
        vertex_label(attribute_name(kinds), col("bucket")).alias("node"),
        col("page_no").cast("int"),
        "degree",
        transform("members", lambda member: player_label(member)).alias("neighbors"),
    )
    labels = [
        vertex_label(lit(kind), col("signature")[kinds.index(kind)])
        for kind in sorted(kinds)
    ]
    player_pages = [
        array(*labels[start : start + page_size])
        for start in range(0, len(labels), page_size)
    ]
    player_adjacency = players.select(
        "queue",
        player_label().alias("node"),
        lit(len(kinds)).cast("long").alias("degree"),
        posexplode(array(*player_pages)).alias("page_no", "neighbors"),
    )
    return bucket_adjacency.unionByName(player_adjacency)


def _member_pages(players: DataFrame, page_size: int) -> DataFrame:
    """Paginate each bucket's ``members``.

    Members are first aggregated map-side into one chunk per block of priorities, which bounds chunk size.
    After that only chunks are shuffled: each is assigned an offset and sliced at the page boundaries.
    """
    chunks = materialize(
        _memberships(players)
        .groupBy(*BUCKET_KEYS, get_block_id("priority").alias("chunk"))
        .agg(
            sort_array(collect_list("priority")).alias("members"),
            count("*").alias("size"),
        )
    )
    with_offsets = with_prefix_aggregates(
        chunks, "chunk", {"ahead": sum_aggregate(col("size"))}, BUCKET_KEYS
    )
    offset, size = col("ahead"), col("size")
    page_numbers = sequence(
        floor(offset / page_size), floor((offset + size - 1) / page_size)
    )
    start = greatest(col("page_no") * page_size - offset, lit(0))
    stop = (col("page_no") + 1) * page_size - offset
    page_slice = F.slice("members", (start + 1).cast("int"), (stop - start).cast("int"))
    pages = (
        with_offsets.withColumn("page_no", explode(page_numbers))
        .groupBy(*BUCKET_KEYS, "page_no")
        .agg(sort_array(flatten(collect_list(page_slice))).alias("members"))
    )
    return count_and_skew_join(
        pages,
        chunks.groupBy(*BUCKET_KEYS).agg(F.sum(size).alias("degree")),
        BUCKET_KEYS,
    )


def vertices(graph: BucketGraph) -> DataFrame:
    """Return one vertex per player and per non-empty bucket."""
    players = graph.players.select(
        "queue", lit(PLAYER_KIND).alias("kind"), col("priority").alias("id")
    )
    return players.union(graph.buckets.select("queue", graph.kind, "bucket"))


def index_vertices(graph: BucketGraph) -> DataFrame:
    """Build the vertex index, which assigns a dense ``node_index`` to every vertex.

    The numbering needs no shuffle and is fixed once returned, but may differ between calls.
    """
    indexed = with_row_numbers(vertices(graph), order=[], name="node_index")
    node = vertex_label(col("kind"), col("id")).alias("node")
    return indexed.select("queue", node, "kind", "id", "node_index")


def encode_edges(edges: DataFrame, vertex_index: DataFrame) -> DataFrame:
    """Add matrix coordinates: ``col_index`` for an edge's source, ``row_index`` for its destination.

    Every edge has a player at one end, and those join keys are evenly distributed. The other end is
    a hub (a bucket or a restart target). Hubs are few and skewed, so they are looked up separately.
    """

    def choose_by_direction(from_player: str, from_bucket: str) -> Column:
        return when(col("src_kind") == PLAYER_KIND, col(from_player)).otherwise(
            col(from_bucket)
        )

    def build_lookup(endpoint: str) -> DataFrame:
        return vertex_index.select(
            "queue",
            col("node").alias(endpoint),
            col("node_index").alias(f"{endpoint}_index"),
        )

    endpoints = edges.withColumns(
        {
            "player": choose_by_direction("src", "dst"),
            "hub": choose_by_direction("dst", "src"),
        }
    )
    hubs = count_and_skew_join(
        build_lookup("hub"),
        endpoints.select("queue", "hub").distinct(),
        ["queue", "hub"],
    )
    return (
        count_and_skew_join(endpoints, hubs, ["queue", "hub"])
        .join(build_lookup("player"), ["queue", "player"])
        .select(
            *edges.columns,
            choose_by_direction("hub_index", "player_index").alias("row_index"),
            choose_by_direction("player_index", "hub_index").alias("col_index"),
        )
    )


def encoded_attribute_edges(graph: BucketGraph) -> DataFrame:
    """Encode the ``attribute_edges`` like ``encode_edges``, with a new vertex index and without shuffling players.

    Vertices are indexed while player rows still contain their buckets, and the edges are emitted last.
    Buckets are labelled once and counted, since a diverse queue has far fewer than ``most_buckets``.
    """
    all_vertices = graph.players.select("queue", "priority", "signature").unionByName(
        graph.buckets.select(*BUCKET_KEYS), allowMissingColumns=True
    )
    indexed = with_row_numbers(all_vertices, order=[], name="node_index")
    hubs = indexed.filter(col("signature").isNull()).select(
        *BUCKET_KEYS,
        _bucket_label(graph).alias("hub"),
        col("node_index").alias("hub_index"),
    )
    members = indexed.filter(col("signature").isNotNull()).select(
        "queue",
        player_label().alias("player"),
        col("node_index").alias("player_index"),
        explode_buckets(),
    )
    forward = ("player", "hub", "hub_index", "player_index")
    reverse = ("hub", "player", "player_index", "hub_index")
    edges = stack(lit(2), *forward, *reverse).alias(
        "src", "dst", "row_index", "col_index"
    )
    return count_and_skew_join(members, hubs, BUCKET_KEYS).select("queue", edges)


def compute_transition_weights(graph: BucketGraph) -> DataFrame:
    """Compute each edge's ``weight``: the probability that the walk does not restart and follows that edge."""
    memberships = graph.with_buckets(_memberships(graph.players), "degree")
    return memberships.select(
        "queue", inline(array(_edge_to_bucket(graph), _edge_to_player(graph)))
    )


def add_restart(graph: BucketGraph) -> DataFrame:
    """Build the full transition matrix: ``compute_transition_weights`` plus each vertex's restart edge to the head.

    Each membership row emits its two edges. The first row of a player or bucket also emits that
    vertex's restart edge. Only the head's own buckets already have an edge to the head; the restart
    weight is added directly to that edge, which avoids another aggregation.
    """
    buckets = graph.with_queues(graph.buckets, "head").select(
        *BUCKET_KEYS, "degree", "first_priority", "head"
    )
    memberships = skew_join(
        _memberships(graph.players), buckets, BUCKET_KEYS, graph.most_buckets
    )

    restart = restart_bonus(graph)
    head = player_label("head")
    is_head = col("priority") == col("head")
    is_first_in_bucket = col("priority") == col("first_priority")
    entries = array(
        _edge_to_bucket(graph),
        _edge_to_player(graph, extra=when(is_head, restart).otherwise(0.0)),
        when(
            col("attribute") == 0,
            _edge_struct(player_label(), lit(PLAYER_KIND), head, restart),
        ),
        when(
            is_first_in_bucket & ~is_head,
            _edge_struct(_bucket_label(graph), graph.kind, head, restart),
        ),
    )
    return memberships.select("queue", inline(entries)).dropna(subset=["src"])


def _edge_to_bucket(graph: BucketGraph) -> Column:
    weight = graph.beta * graph.weight_of("attribute")
    return _edge_struct(player_label(), lit(PLAYER_KIND), _bucket_label(graph), weight)


def _edge_to_player(graph: BucketGraph, extra: Column | float = 0.0) -> Column:
    return _edge_struct(
        _bucket_label(graph),
        graph.kind,
        player_label(),
        graph.beta / col("degree") + extra,
    )


def _edge_struct(src: Column, src_kind: Column, dst: Column, weight: Column) -> Column:
    return struct(
        src.alias("src"),
        dst.alias("dst"),
        src_kind.alias("src_kind"),
        weight.alias("weight"),
    )


def seed_vector(members: DataFrame) -> DataFrame:
    """Build each request's sparse start vector: a total ``mass`` of 1, split evenly among its ``members``."""
    members = checkpoint(members.select("request_id", "priority"))
    with_counts = count_and_skew_join(
        members, members.groupBy("request_id").count(), ["request_id"]
    )
    return with_counts.select(
        "request_id", player_label().alias("node"), (1 / col("count")).alias("mass")
    )
