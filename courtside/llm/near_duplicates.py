"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch keeps its ``k``
smallest hashes. Inverted lists of retained values propose pairs, the sketch of
the pair's union estimates their similarity, and the full shingle sets decide.

Documents with equal shingle sets are one node from the start. A list with few
documents proposes all its pairs. A list with many (a passage that countless
documents share, or a large group of edited copies) proposes only links to its
most typical document, then to the nearest neighbour of that one (edited copies
all lie around their original, so this step finds it), and its members are also listed under every other value
of their sketches, where documents that share edits meet in short lists. What
stays apart after that although nearly all of it stands in long lists is compared
with those of the group that share one of its rarest shingles, in blocks where they are many. So no group is ever
expanded into all its pairs, and documents that only share a long passage are not compared at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.group_values import join_group_values
from courtside.llm.id_sets import counted_ids
from courtside.llm.scratch import scratch_tables
from courtside.llm.words import list_column, mix, shingle_sets, text_blocks, word_hashes

SKETCH = 64  # retained hashes per document
LISTED = 8  # of these, the values that list every document; a pair at 0.8 misses all with chance 0.2 ** 8
SHORT_LIST = 24  # documents in a list that proposes all its pairs
DIRECT = 1_000_000  # up to so many pairs within groups are compared without looking for shared rare shingles first
BLOCK_SHINGLES = 1_000_000  # shingles on each side of a block comparison (8 MB)


def _fingerprint(shingles: np.ndarray) -> int:
    """Four bits of the smallest hash in each of 16 parts of a sorted set, in one number."""
    parts, first = np.unique(shingles & 15, return_index=True)
    return int(np.bitwise_or.reduce(((shingles[first] >> 4) & 15) << (4 * parts))) if len(parts) else 0


def _may_be_similar(a: str, b: str) -> Column:
    """At least 6 of the 16 parts agree: true for one random pair in 250, false for one in 50,000 at similarity 0.8."""
    other = F.col(a).bitwiseXOR(F.col(b))
    for shift in (1, 2):
        other = other.bitwiseOR(F.shiftrightunsigned(other, shift))
    return F.bit_count(other.bitwiseAND(F.lit(0x1111111111111111))) <= 10


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, marks, sketches = [], [], [], []
        for _, data, offsets in text_blocks(batch.column(1)):
            for s in shingle_sets(*word_hashes(data, offsets), width):
                sizes.append(len(s))
                u = s.view(np.uint64)
                keys.append(np.array([mix(u).sum(dtype=np.uint64), mix(u ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)]).tobytes())
                marks.append(_fingerprint(s))
                sketches.append(s[:SKETCH])
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(marks, pa.int64()), list_column(sketches)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set_key", "mark", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            sets = list(shingle_sets(*word_hashes(data, offsets), width))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), list_column(sets)], ["id", "shingles"])


def _listed(nodes: DataFrame, values: Column, similarity: float) -> DataFrame:
    """``(id, mark, side, key)`` for each node and value, apart by set size.

    Sets of similar documents differ in size by at most the similarity, so they
    lie in the same or in neighbouring size classes and share one of two keys,
    told apart by ``side``.
    """
    size_class = F.floor(F.log(F.col("n")) / -log(similarity))
    return nodes.select("id", "mark", size_class.alias("size"), F.explode(values).alias("value")).select(
        "id", "mark", F.posexplode(F.array(F.xxhash64("value", "size"), F.xxhash64("value", F.col("size") + 1))).alias("side", "key")
    )


def _pairs_of_short_lists(listed: DataFrame) -> DataFrame:
    short = listed.where(F.col("documents") <= SHORT_LIST)
    other = short.select("key", F.col("id").alias("b"), F.col("mark").alias("mark_b"))
    pairs = short.select("key", F.col("id").alias("a"), "mark").join(other, "key").where(F.col("a") < F.col("b"))
    return pairs.where(_may_be_similar("mark", "mark_b")).select("a", "b").distinct()


def _least_estimate(similarity: float) -> float:
    """Five standard deviations of a sketch's estimate below the threshold."""
    return similarity - 5 * sqrt(similarity * (1 - similarity) / SKETCH)


def _candidates(nodes: DataFrame, similarity: float, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Proposed pairs ``(a, b, hub)``, and ``(hub, id)`` for documents that may have neighbours in long lists only.

    Similar documents share most values. If none of the shared ones stands in a
    short list, most values of both documents stand in long ones.
    """
    def with_length(listed: DataFrame) -> DataFrame:
        return listed.join(listed.groupBy("key").agg(F.count("*").alias("documents")).where("documents > 1"), "key")

    first = with_length(_listed(nodes, F.slice("sketch", 1, LISTED), similarity))
    crowded = first.where(F.col("documents") > SHORT_LIST).select("id").distinct()
    every = keep(with_length(_listed(nodes.join(crowded, "id", "left_semi"), F.col("sketch"), similarity)), "lists")
    # A typical document shares most of its values with most others.
    typical = every.groupBy("id").agg(F.sum("documents").alias("shared"))
    long = every.where(F.col("documents") > SHORT_LIST)
    long_lists = long.select("key", "id").join(typical, "id")
    # Four of the most typical documents serve a group's lists in turn: a single one could lie off centre.
    rank = F.struct(F.floor(20 * F.log("shared")), F.xxhash64("id", F.pmod("key", F.lit(4))), "id")
    hubs = long_lists.groupBy("key").agg(F.max(rank).alias("hub")).select("key", F.col("hub.id").alias("hub"))
    spokes = long_lists.join(hubs, "key").where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"), "hub")
    short = _pairs_of_short_lists(first).union(_pairs_of_short_lists(every)).withColumn("hub", F.lit(None))
    pairs = short.union(spokes).groupBy("a", "b").agg(F.max("hub").alias("hub"))

    retained = F.least(F.col("n"), F.lit(SKETCH))
    common = long.groupBy("id", "side").count().join(nodes.select("id", "n"), "id")
    common = common.where(F.col("count") >= _least_estimate(similarity) * retained).select("id").distinct()
    members = long.select("key", "id").join(common, "id", "left_semi").join(hubs, "key").select("hub", "id").distinct()
    return pairs, members


def _estimated(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose similarity, estimated from the sketch of their union, may reach the threshold."""
    sketches = nodes.select("id", "sketch")
    joined = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    return joined.where(shared >= _least_estimate(similarity) * F.size(union)).select("a", "b", "hub")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds the exact ``jaccard`` of the full sets, and ``linked`` decided in whole numbers."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    both = both.select(*pairs.columns, F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    union = F.col("total") - F.col("shared")
    return both.select(*pairs.columns, (F.col("shared") / union).alias("jaccard"), (100 * F.col("shared") >= percent * union).alias("linked"))


def _towards_centres(compared: DataFrame) -> DataFrame:
    """Pairs of the documents that a hub did not link with the hub's nearest neighbour.

    Of equally near ones, the neighbour that is also close to other hubs counts.
    """
    spokes = compared.where("hub IS NOT NULL").select("hub", F.when(F.col("a") == F.col("hub"), F.col("b")).otherwise(F.col("a")).alias("id"), "jaccard", "linked")
    close = spokes.groupBy("id").agg(F.sum("jaccard").alias("closeness"))
    centres = spokes.join(close, "id").groupBy("hub").agg(F.max(F.struct("jaccard", "closeness", "id")).alias("best")).select("hub", F.col("best.id").alias("centre"))
    apart = spokes.where("NOT linked").join(centres, "hub").where("id <> centre")
    return apart.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _links_of_blocks(apart: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """Components that similar documents of the two blocks connect."""
    sets = apart["shingles"].combine_chunks()
    lengths = sets.value_lengths().to_numpy()
    values, owners = sets.flatten().to_numpy(), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    components, links = apart["component_id"].to_pylist(), set()
    for component, shingles in zip(members["component_id"].to_pylist(), members["shingles"], strict=True):
        other = shingles.values.to_numpy()
        first = np.searchsorted(values, other)
        hits = np.searchsorted(values, other, "right") - first
        at = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        similar = np.flatnonzero(100 * shared >= percent * (lengths + len(other) - shared))
        links.update((components[i], component) for i in similar if components[i] != component)
    kind = apart.schema.field("component_id").type
    return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})


def _prefixes(placed: DataFrame, sets: DataFrame, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The ``key`` of each document's rarest shingles within its group, so many that similar documents share one.

    Two sets that agree to ``percent`` cannot both leave out the shared shingles when each gives the first
    100 - ``percent`` percent (and one more) of its shingles in a common order.
    """
    shingles = placed.join(sets, "id").select(*placed.columns, F.explode("shingles").alias("shingle"))
    shingles = shingles.select(*placed.columns, F.xxhash64("group", "shingle").alias("key"))
    common = shingles.groupBy("key").agg(F.count("*").alias("documents")).where(F.col("documents") > SHORT_LIST)
    common = keep(common.withColumn("frequency", F.col("documents")), "common")
    rarity = F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "key")
    known = join_group_values(shingles, common, "key", size="documents", spread_by="id", how="left")
    ordered = known.groupBy(*placed.columns).agg(F.sort_array(F.collect_list(rarity)).alias("shingles"))
    first = F.slice("shingles", 1, F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    return keep(ordered.select(*placed.columns, F.explode(F.transform(first, lambda s: s["key"])).alias("key")), "prefixes")


def _may_meet(placed: DataFrame, sets: DataFrame, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Of documents that may have missing links: pairs ``(a, b)`` that share a rare shingle, and documents that share frequent ones."""
    prefixes = _prefixes(placed, sets, percent, keep)
    lists = prefixes.groupBy("key").agg(
        F.count("*").alias("n"), F.count("*").alias("documents"), F.min("component_id").alias("least"), F.max("component_id").alias("most"), F.bool_or("apart").alias("any_apart")
    )
    lists = keep(lists.where("any_apart AND least <> most").select("key", "n", "documents"), "prefix_lists")
    listed = join_group_values(prefixes.select("group", "id", "component_id", "apart", "key"), lists, "key", size="n", spread_by="id")
    short = listed.where(F.col("documents") <= SHORT_LIST)
    other = short.select("key", F.col("id").alias("b"), F.col("component_id").alias("other_id"), F.col("apart").alias("other_apart"))
    pairs = short.withColumnRenamed("id", "a").join(other, "key").where("a < b AND component_id <> other_id AND (apart OR other_apart)")
    return pairs.select("a", "b").distinct(), listed.where(F.col("documents") > SHORT_LIST).select("group", "id").distinct()


def _links_of_left_out(
    members: DataFrame, components: DataFrame, sets: DataFrame, percent: int, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Links ``(a, b)`` between components that share a hub but were not connected yet.

    A missing link has an end outside the hub's component. Such documents are compared with all others of
    the group, on full sets and in blocks of bounded size. Where that would be much work, only
    documents that share one of their rarest shingles can be similar: if few share it, they are compared in
    pairs, and only those that share frequent ones in blocks. Both ways find the same links.
    """
    of = lambda name: components.toDF(name, f"{name}_component")
    placed = members.join(of("hub"), "hub", "left").join(of("id"), "id", "left").select(
        F.coalesce("hub_component", "hub").alias("group"), "id", F.coalesce("id_component", "id").alias("component_id")
    ).distinct()
    placed = placed.join(sets.select("id", F.size("shingles").alias("n")), "id").withColumn("apart", F.col("group") != F.col("component_id"))
    placed = keep(placed, "placed")
    of_group = placed.groupBy("group").agg((F.count("*") * F.count_if("apart")).alias("pairs"))
    linked = None
    if (of_group.agg(F.sum("pairs")).first()[0] or 0) > DIRECT:
        placed = keep(placed.join(of_group.where("pairs > 0").select("group"), "group", "left_semi"), "left_out")
        pairs, crowded = _may_meet(placed, sets, percent, keep)
        of_pair = placed.select("id", "component_id").distinct()
        linked = _compared(pairs, sets, percent).where("linked").select("a", "b")
        linked = linked.join(of_pair.toDF("a", "component_a"), "a").join(of_pair.toDF("b", "component_b"), "b").select("component_a", "component_b")
        placed = keep(placed.join(crowded, ["group", "id"], "left_semi"), "crowded")
    blocks = lambda total: F.ceil(total / BLOCK_SHINGLES).cast("int")
    sizes = placed.groupBy("group").agg(blocks(F.sum("n")).alias("blocks"), blocks(F.sum(F.when(F.col("apart"), F.col("n")))).alias("apart_blocks"))
    placed = placed.join(sizes.where("apart_blocks > 0"), "group")

    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    apart = placed.where("apart").select("group", block("apart_blocks").alias("i"), every("blocks").alias("j"), "id", "component_id")
    others = placed.select("group", every("apart_blocks").alias("i"), block("blocks").alias("j"), "id", "component_id")
    # New column names: Spark takes the two sides for one table otherwise.
    columns = ["group", "i", "j", "component_id", "shingles"]
    apart, others = (side.join(sets, "id").select(columns).toDF(*columns).groupBy("group", "i", "j") for side in (apart, others))
    kind = members.schema["id"].dataType.simpleString()
    compare = lambda left, right: _links_of_blocks(left, right, percent)
    links = apart.cogroup(others).applyInArrow(compare, f"a {kind}, b {kind}")
    return links if linked is None else links.union(linked)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (never null) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable over links) and ``kept``
    (the row is that document). Null, empty and blank texts have no shingles
    and stay alone. A text of fewer than ``width`` words is one shingle.
    """
    with scratch_tables(docs.sparkSession) as keep:
        return _grouped(docs.select("doc_id", "text"), width, percent, keep).checkpoint()


def _grouped(texts: DataFrame, width: int, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    similarity = percent / 100
    id_type = texts.schema["doc_id"].dataType.simpleString()
    profiles = keep(texts.mapInArrow(partial(_profiles, width=width), f"id {id_type}, n long, set_key binary, mark long, sketch array<long>"), "profiles")
    nodes = profiles.where("n > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("mark").alias("mark"), F.first("sketch").alias("sketch"))
    nodes = keep(nodes, "nodes")

    with scratch_tables(texts.sparkSession) as keep_lists:
        pairs, members = _candidates(nodes, similarity, keep_lists)
        pairs, members = keep(_estimated(pairs, nodes, similarity), "pairs"), keep(members, "members")
    needed = counted_ids(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(members.select("id")))
    sets = texts.join(needed, "doc_id", "left_semi").mapInArrow(partial(_sets, width=width), f"id {id_type}, shingles array<long>")
    sets = keep(sets, "sets")
    compared = keep(_compared(pairs, sets, percent), "compared")
    further = _compared(_towards_centres(compared), sets, percent)
    links = compared.where("linked").select("a", "b").union(further.where("linked").select("a", "b"))

    components = connected_components(links)
    joined = connected_components(_links_of_left_out(members, components, sets, percent, keep)).toDF("component_id", "joined_id")
    groups = nodes.select("set_key", "id").join(components, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    groups = groups.join(joined, "component_id", "left").select("set_key", F.coalesce("joined_id", "component_id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return profiles.join(groups, "set_key", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{raw_dir}/documents.parquet"), width=3, percent=85)
