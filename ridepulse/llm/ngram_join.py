"""Documents whose sets of word shingles are nearly equal (Jaccard join).

Two documents link when their sets share at least ``percent`` per cent of
their union.  No link is lost, and no list of all pairs is ever made:

1. *Groups.*  Equal sets count once.  Each set is cut into more parts, by hash
   range, than a linked pair can have differing shingles, so a linked pair
   agrees in at least one whole part.  Below about 86 per cent such parts would
   hold few shingles or none; there linked sets share several of their first
   shingles instead, taken in an order that puts rare ones first.  A set with fewer
   that any other set has too is left out, so single quotes don't chain documents.
   Sets that share a part or first shingle, directly or through others, form a group
   of similar documents.
2. *Matrix.*  Inside a group the documents are split again by their rarest
   shingles.  Blocks of up to 256 of them store the union of their shingles;
   the overlap of a document with that union bounds its overlap with every
   member.
3. *Opening.*  Only where the bound allows a link are the members compared, as
   one matrix product.  Links merge labels, so memory stays linear.

A group too large for one task is dealt into blocks that meet pair by pair.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z.  A
text of fewer words than a shingle has its whole word sequence as one shingle.
Null, empty and blank texts have no shingle and link with nothing.  Documents
without an id take part through their copies only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.components import components
from ridepulse.llm.flat import mix, shingle_sets, text_slices
from ridepulse.llm.store import stored

# shingles of one block; a task holds two blocks
BLOCK_SHINGLES = 3_000_000
UNION_DOCUMENTS = 256
# with fewer than this, most sets have empty parts and need their prefix anyway
SHINGLES_PER_PART = 4
# linked sets must have one of this many shingles in common among their first ones
SHARED_PART = 20
# document counts are kept for this many ranges of shingle hashes, whatever the input's size
COUNTER_BITS = 24
COUNTER_PARTS = 64
TABLES_ADDED = 64


# --- parts ---------------------------------------------------------------


def size_classes(limit: int) -> np.ndarray:
    """Smallest set size of each class; sizes within a class share a number of parts."""
    bounds = [1]
    while bounds[-1] <= limit:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


def by_first_shingles(percent: int) -> bool:
    """Whether linked sets are found by their first shingles instead of their parts."""
    return percent < SHINGLES_PER_PART * (100 - percent) * 3 / 2


def first_shingles(tokens: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """Keys of one set: linked sets have ``1 + n // SHARED_PART`` in common, in any order that all sets share.

    ``n`` is the size of the smaller one.
    Here shingles of rarely used hash ranges come first, so a passage that many
    documents quote seldom makes them candidates.
    """
    order = np.lexsort((tokens, counts[tokens >> np.uint64(64 - COUNTER_BITS)]))
    return tokens[order[: len(tokens) - -(-percent * len(tokens) // 100) + 1 + len(tokens) // SHARED_PART]]


def repeated_keys(firsts: DataFrame, percent: int) -> DataFrame:
    """The first shingles narrowed to those by which a set can still meet a linked one.

    Linked sets share at least as many first shingles as the smallest partner has to.
    So a set with fewer that occur elsewhere links with nothing.  Of the others, all
    but that number less one suffice, now in the order of their exact counts.
    """
    shared = F.expr(f"cast(1 + ((n_shingles * {percent} + 99) div 100) div {SHARED_PART} as int)")
    uses = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return (
        firsts.select("doc_id", shared.alias("shared"), F.explode("keys").alias("key"))
        .withColumn("uses", uses)
        .where("uses > 1")
        .groupBy("doc_id", "shared")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "key"))).alias("found"))
        .where("size(found) >= shared")
        .select("doc_id", F.expr("slice(found, 1, size(found) - shared + 1).key").alias("keys"))
    )


def _to_scale(counts: np.ndarray) -> bytes:
    """Counts as one byte each, on a logarithmic scale; few of them as places, then bytes.

    So a task sends no more than a few bytes for each shingle that it read.
    """
    scaled = np.round(8 * np.log2(1.0 + counts)).astype(np.uint8)
    used = np.flatnonzero(scaled)
    if 5 * len(used) < len(scaled):
        return used.astype(np.uint32).tobytes() + scaled[used].tobytes()
    return scaled.tobytes()


def _scaled(written: bytes) -> np.ndarray:
    """The bytes of all counts of a part."""
    size = (1 << COUNTER_BITS) // COUNTER_PARTS
    if len(written) == size:
        return np.frombuffer(written, np.uint8)
    scaled, n = np.zeros(size, np.uint8), len(written) // 5
    scaled[np.frombuffer(written, np.uint32, n)] = np.frombuffer(written, np.uint8, n, 4 * n)
    return scaled


def _from_scale(written: bytes) -> np.ndarray:
    return np.exp2(_scaled(written) / 8) - 1


def _count_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                tokens, _ = shingle_sets(rows.column("text"), size)
                np.add.at(counts, (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        parts = pa.array([_to_scale(part) for part in counts.reshape(COUNTER_PARTS, -1)])
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), parts], ["part", "counts"])

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(_from_scale(counts.as_py()) for counts in table.column("counts"))
    return pa.table(
        {
            "part": table.column("part")[:1].combine_chunks(),
            "task": pa.array([table.column("task")[0].as_py() // TABLES_ADDED]),
            "counts": pa.array([_to_scale(total)]),
        }
    )


def shingle_counts(rows: DataFrame, size: int) -> np.ndarray:
    """About how many documents use each range of shingle hashes, as a table of fixed size."""
    counted = rows.select("text").mapInArrow(_count_shingles(size), "part int, counts binary")
    counted = counted.select("part", F.spark_partition_id().cast("long").alias("task"), "counts")
    for _ in range(4):  # enough for 64^4 tasks, none of which takes the tables of all others
        together = F.floor(F.col("task") / TABLES_ADDED)
        counted = counted.groupBy("part", together).applyInArrow(_add_counts, "part int, task long, counts binary")
    table = np.zeros((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), np.uint8)
    for row in counted.select("part", "counts").toLocalIterator():
        table[row.part] = _scaled(row.counts)
    return table.reshape(-1)


def part_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set (ascending hashes): linked sets have at least one key in common.

    A pair whose smaller set has ``a`` shingles differs in at most
    ``a * (100 - percent) / percent`` of them.  With two parts more than that, two
    parts agree.  Parts without shingles give no key; a set with two or more of them
    also gives the shingles of its prefix, which linked sets cannot avoid sharing.
    """
    n = len(tokens)
    classes = size_classes(n)
    own = len(classes) - 2
    keys = []
    for level in (own, own - 1):
        if level < 0 or (level < own and (classes[own] - 1) * 100 < percent * n):
            continue  # no partner of this set is that small
        differing = (100 - percent) * (int(classes[level + 1]) - 1) // percent
        if not differing:
            continue  # linked sets of this size are equal
        parts = differing + 2
        part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        label = mix(part[first] + np.uint64(level << 32) + np.uint64(1))
        keys.append(mix(np.add.reduceat(mix(tokens), first) ^ label))
        if parts - len(first) >= 2:
            prefix = n - -(-percent * n // 100) + 1
            keys.append(mix(tokens[:prefix] ^ np.uint64(level + 1)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _signatures(size: int, percent: int, counts: np.ndarray | None):
    def keys(tokens: np.ndarray) -> np.ndarray:
        return part_keys(tokens, percent) if counts is None else first_shingles(tokens, percent, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                tokens, bounds = shingle_sets(rows.column("text"), size)
                sets = [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                sums = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        pa.array(sums[:, 0]),
                        pa.array(sums[:, 1]),
                        _lists([keys(s) if len(s) else s for s in sets]),
                    ],
                    ["doc_id", "n_shingles", "sum1", "sum2", "keys"],
                )

    return run


def _first_of_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and key one document; the others with that key link to it at once.

    So a key that many documents share reaches the shuffle once per batch.
    """
    for batch in batches:
        lists = batch.column("keys")
        keys = lists.flatten().to_numpy(zero_copy_only=False)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        ids = np.repeat(ids, np.diff(lists.offsets.to_numpy()))
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        hub = ids[new][np.cumsum(new) - 1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([keys[new], np.zeros((~new).sum(), np.int64)])),
                pa.array(np.concatenate([ids[new], ids[~new]])),
                pa.array(np.concatenate([ids[new], hub[~new]])),
            ],
            ["key", "a", "b"],
        )


# --- the matrix inside a group -------------------------------------------


def linked_labels(tokens: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Label equal for documents joined by links, among sets given as ascending hashes."""
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    labels = np.arange(n)
    owner = np.repeat(labels, sizes)
    _, token, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    # a shingle that only one document has can't be in an overlap, and comes first in its prefix
    common = counts[token] > 1
    alone = np.bincount(owner[~common], minlength=n)
    room = sizes - -(-percent * sizes // 100) + 1 - alone
    token, owner = token[common], owner[common]
    order = np.lexsort((token, counts[token], owner))
    place = np.arange(len(order)) - np.searchsorted(owner, owner)
    rare = order[place < room[owner]]
    for members in _sharing(token[rare], owner[rare], n):
        _open(members, token, owner, sizes, percent, labels)
    return labels


def _sharing(token: np.ndarray, owner: np.ndarray, n: int) -> list[np.ndarray]:
    """Documents that share any of the given tokens, directly or through others."""
    group = np.arange(n)
    if not len(token):
        return []
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    lengths = np.diff(np.append(starts, len(token)))
    while True:
        low = np.repeat(np.minimum.reduceat(group[owner], starts), lengths)
        new = group.copy()
        np.minimum.at(new, owner, low)
        new = new[new]
        if (new == group).all():
            break
        group = new
    seen = np.unique(owner)
    seen = seen[np.argsort(group[seen], kind="stable")]
    parts = np.split(seen, np.flatnonzero(np.diff(group[seen])) + 1)
    return [p for p in parts if len(p) > 1]


def _open(members, token, owner, sizes, percent, labels) -> None:
    """Compare the members of one group, block by block, and merge the labels of linked ones."""
    low, high = np.searchsorted(owner, members), np.searchsorted(owner, members, "right")
    inside = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
    vocabulary, column = np.unique(token[inside], return_inverse=True)
    row = np.repeat(np.arange(len(members)), high - low)
    size = sizes[members]
    for start in range(0, len(members), UNION_DOCUMENTS):
        own = (row >= start) & (row < start + UNION_DOCUMENTS)
        union = np.zeros(len(vocabulary), bool)
        union[column[own]] = True
        bound = np.bincount(row[union[column]], minlength=len(members))
        open_rows = np.flatnonzero(bound * 100 >= percent * size)
        local = np.cumsum(union) - 1
        targets = open_rows[(open_rows >= start) & (open_rows < start + UNION_DOCUMENTS)]
        if not len(targets):
            continue
        block = _dense(targets, row, column, union, local)
        step = max(1, 8_000_000 // block.shape[1])
        for at in range(0, len(open_rows), step):
            asking = open_rows[at : at + step]
            shared = _dense(asking, row, column, union, local) @ block.T
            either = size[asking][:, None] + size[targets][None] - shared
            hit = shared * 100 >= either * percent
            for k, target in enumerate(targets):
                found = np.unique(labels[members[np.append(asking[hit[:, k]], target)]])
                if len(found) > 1:
                    labels[np.isin(labels, found)] = found[0]


def _dense(rows, row, column, union, local) -> np.ndarray:
    place = np.full(row[-1] + 1, -1)
    place[rows] = np.arange(len(rows))
    use = (place[row] >= 0) & union[column]
    out = np.zeros((len(rows), int(local[-1]) + 1), np.float32)
    out[place[row[use]], local[column[use]]] = 1
    return out


def _links_in_block(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        tokens, bounds = [], [0]
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for rows in text_slices(batch, "text"):
                part, ends = shingle_sets(rows.column("text"), size)
                tokens.append(part)
                bounds.extend(bounds[-1] + ends[1:])
        labels = linked_labels(np.concatenate(tokens), np.array(bounds), percent)
        return pa.table({"a": ids, "b": ids[labels]})

    return run


# --- the join ------------------------------------------------------------


def similar_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable through links, the document's own
    included.  Ids are whole numbers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, n_shingles long, sum1 long, sum2 long, keys array<long>"
    counts = shingle_counts(rows, size) if by_first_shingles(percent) else None
    signed = stored(rows.mapInArrow(_signatures(size, percent, counts), schema), "shingle_sets")

    same = ["n_shingles", "sum1", "sum2"]
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = filled.groupBy(*same).agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    firsts = stored(firsts.select(*same, "first.*"), "shingle_set_firsts")

    if counts is None:
        keyed = firsts.where(F.size("keys") > 0).select("doc_id", "keys")
    else:
        keyed = stored(repeated_keys(firsts, percent), "repeated_keys")
    shared = keyed.mapInArrow(_first_of_key, "key long, a long, b long")
    # a key comes once per batch here, so that no key gathers many rows in one task
    lowest = F.min("a").over(Window.partitionBy("key"))
    across = shared.where("a = b").select("key", "a").select("a", lowest.alias("b")).where("a != b")
    groups = components(shared.where("a != b").select("a", "b").union(across))

    members = groups.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    volume = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.join(volume, "component").select("node", "component", "blocks", block.alias("block"))
    met = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j"))
    )
    members = members.select(F.col("node").alias("doc_id"), "component", F.explode(met).alias("pair"))
    links = (
        rows.join(members, "doc_id")
        .groupBy("component", "pair")
        .applyInArrow(_links_in_block(size, percent), "a long, b long")
    )
    linked = components(links)

    classes = firsts.join(linked, firsts["doc_id"] == linked["node"], "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id")
    )
    return signed.join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without all but the first of each component, columns unchanged."""
    found = similar_documents(docs, size, percent, id_col, text_col)
    later = found.where("doc_id != component_id").select(F.col("doc_id").alias("__later_id"))
    return docs.join(later, docs[id_col] == later["__later_id"], "left_anti")
