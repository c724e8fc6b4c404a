"""Prefix trie of conversations, to find what their shared beginnings would save.

A conversation is a path of 16-byte turn ids, so the order of paths as bytes is the order of
the trie.  As in a burst trie, paths lie in containers under the trie's heads: a container
holds every path below one prefix.  Containers with too many paths are burst by the turn that
follows their common prefix, until all are small.  These are sorted and swept into nodes, each
in one pass that holds only the nodes still open; the heads above them add up what the
containers below report.  Equal conversations are one path, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import session_of, stored
from faunaflow.operators.joins import broadcast_if_small

CONTAINER_PATHS = 4096
ID = 16  # bytes of a turn id
SHARED_TURNS, FAMILY = 4, 20
ID_BLOCK = 4096  # range of conversation ids that are joined as text by one task

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as ``conv_id`` and ``turns``, an array of ``id`` and ``words``.

    A turn's id is a hash of its role and text; null counts as empty.  Turns are in the order
    of ``turn``, null first; equal numbers are in the order of role and id.  Words are parted
    by ASCII blanks.  Rows without ``conv_id`` take no part.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, ID)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turn = F.struct(F.col("turn"), role.alias("role"), turn_id.alias("id"), words.alias("words"))
    listed = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("t"))
    return listed.select("conv_id", F.transform("t", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


def with_shared_openings(convs: DataFrame) -> DataFrame:
    """Each conversation rebuilt so that families of twenty share some of their first turns.

    A conversation begins with the first 0 to 3 turns (by a checksum of its id) of the one
    whose id is the multiple of twenty below, then goes on with its own turns after these.
    """
    shared = (F.crc32(F.col("conv_id").cast("string")) % SHARED_TURNS).cast("int")
    first = F.col("conv_id") - F.col("conv_id") % FAMILY
    openings = convs.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("first"), F.slice("turns", 1, SHARED_TURNS - 1).alias("opening"))
    both = convs.withColumn("first", first).join(openings, "first", "left")
    none = F.slice("turns", 1, 0)
    rebuilt = F.concat(F.slice(F.coalesce("opening", none), F.lit(1), shared), F.slice("turns", shared + 1, F.size("turns")))
    return both.select("conv_id", rebuilt.alias("turns"))


def _joined(parts: Column) -> Column:
    """Binary values one after the other."""
    return F.unhex(F.array_join(F.transform(parts, F.hex), ""))


def _paths(convs: DataFrame) -> DataFrame:
    """Distinct paths: ``path, words, conv_id`` (the smallest), ``n_convs`` and ``ends_sha256``.

    Ids of equal conversations are joined to text in blocks of the id range, so many tasks
    share that work; the digest then reads the blocks of a path in order.
    """
    rows = convs.select("conv_id", _joined(F.col("turns.id")).alias("path"), F.col("turns.words").alias("words"))
    block = F.floor(F.col("conv_id") / ID_BLOCK).cast("long")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = rows.groupBy("path", "words", block.alias("block")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for b in batches:
            out = []
            for path, words, conv_id, n, ids in zip(*(b.column(c).to_pylist() for c in ("path", "words", "conv_id", "n_convs", "ids"))):
                if held and held[0] == path:
                    digest.update(b",")
                    held[3] += n
                else:
                    if held:
                        out.append((*held, digest.hexdigest()))
                    held, digest = [path, words, conv_id, n], hashlib.sha256()
                digest.update(ids.encode())
            if out:
                yield _batch(out, PATH_TYPES)
        if held:
            yield _batch([(*held, digest.hexdigest())], PATH_TYPES)

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(run, "path binary, words array<long>, conv_id long, n_convs long, ends_sha256 string")


PATH_TYPES = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
_COUNTS = [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
SWEPT_TYPES = pa.schema([*_COUNTS, ("ends_sha256", pa.string()), ("above", pa.binary()), ("above_words", pa.list_(pa.int64()))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), schema.types)], schema=schema)


def _common(a: Column, b: Column) -> Column:
    """The number of turns with which two paths begin alike."""
    most = F.least(F.octet_length(a), F.octet_length(b)) / ID
    same = F.filter(F.sequence(F.lit(0), most.cast("int")), lambda k: F.substring(a, F.lit(1), k * ID) == F.substring(b, F.lit(1), k * ID))
    return F.array_max(same)


def _contained(paths: DataFrame, most: int) -> DataFrame:
    """Every path with its container ``head`` and ``inner``, the depth from which the container holds whole subtrees."""
    rest, placed = paths, []
    while True:
        sizes = rest.groupBy("head").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")).where(F.col("n") > most)
        large = stored(sizes.select("head", (_common(F.col("low"), F.col("high")) + 1).alias("fork")), "large-containers")
        if large.isEmpty():
            placed.append(rest)
            break
        large = broadcast_if_small(large)
        placed.append(rest.join(large, "head", "left_anti").select(*rest.columns))
        # a path that ends where its container is burst is alone in its new one
        head = F.substring(F.col("path"), F.lit(1), F.col("fork") * ID)
        rest = stored(rest.join(large, "head").withColumn("head", head).withColumn("inner", F.col("fork")).select(*rest.columns), "burst-containers")
    out = placed[0]
    for p in placed[1:]:
        out = out.union(p)
    return out


class _Open:
    """A node whose subtree is still being read, with its finished children."""

    def __init__(self, conv_id: int, words: int):
        self.conv_id, self.words, self.n_convs, self.ends = conv_id, words, 0, NO_ENDS
        self.leaves, self.saved, self.n_children = 0, 0, 0
        self.children: list[list] = []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted containers to nodes.

    The top node of a container also tells the prefix ``above`` it and the words of its turns;
    its parent is not known here.  A path that ends above gives a row that is no node.
    """
    stack: list[_Open] = []
    head, inner, last, last_words = None, 0, b"", []
    out: list[list] = []

    def close(depth: int) -> None:
        """Finish the open nodes deeper than ``depth``; a node names its children's parent."""
        while stack and inner + len(stack) - 1 > depth:
            node = stack.pop()
            leaves, saved = node.leaves or 1, node.saved + (node.n_convs - 1) * node.words
            for child in node.children:
                child[2] = node.conv_id
            out.extend(node.children)
            row = [node.conv_id, inner + len(stack), None, node.n_convs, node.n_children, leaves, saved, node.ends, None, None]
            if stack:
                up = stack[-1]
                up.conv_id, up.n_convs = min(up.conv_id, node.conv_id), up.n_convs + node.n_convs
                up.leaves, up.saved, up.n_children = up.leaves + leaves, up.saved + saved, up.n_children + 1
                up.children.append(row)
            else:
                if inner:
                    row[8:] = last[: (inner - 1) * ID], last_words[: inner - 1]
                out.append(row)

    columns = ("path", "words", "conv_id", "n_convs", "ends_sha256", "head", "inner")
    for b in batches:
        for path, words, conv_id, n, ends, own_head, own_inner in zip(*(b.column(c).to_pylist() for c in columns)):
            depth = len(path) // ID
            if own_head != head:
                close(-1)
                head, inner = own_head, own_inner
                shared = inner - 1
            else:
                shared = inner
                while shared < depth and path[shared * ID : (shared + 1) * ID] == last[shared * ID : (shared + 1) * ID]:
                    shared += 1
                close(shared)
            last, last_words = path, words
            if depth < inner:
                out.append([conv_id, None, None, n, None, 0, 0, ends, path, words])
            else:
                stack += [_Open(conv_id, words[at - 1] if at else 0) for at in range(shared + 1, depth + 1)]
                end = stack[-1]
                end.conv_id, end.n_convs, end.ends = min(end.conv_id, conv_id), end.n_convs + n, ends
            if len(out) > 4096:
                yield _batch(out, SWEPT_TYPES)
                out.clear()
    close(-1)
    if out:
        yield _batch(out, SWEPT_TYPES)


def trie(convs: DataFrame, container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """One row for each distinct beginning of the conversations (``conv_id, turns``).

    - ``conv_id``: the smallest member, that is, conversation with this beginning; ``depth``:
      its turns; ``parent_conv_id``: the parent's ``conv_id``, null for the root.
    - ``n_convs``: members; ``n_children``, ``n_leaves``: children, and childless nodes in
      the subtree, the node itself included.
    - ``saved_tokens``: words that need no second reading if every beginning in the subtree
      is read once: (members - 1) times the words of the last turn, summed.
    - ``ends_sha256``: digest of the comma-joined ids of the members that end here.

    The root has no turn and holds all conversations, those without turns too.  No
    conversations give no rows.
    """
    session_of(convs)
    # at first all paths lie in the container of the root
    paths = stored(_paths(convs).select("*", F.lit(b"").alias("head"), F.lit(0).alias("inner")), "conversation-paths")
    placed = _contained(paths, container_paths)
    swept = placed.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep, f"{NODE}, above binary, above_words array<long>")
    swept = stored(swept, "trie-nodes")
    names = [c.name for c in swept.schema[:8]]
    nodes = swept.where("above is null").select(*names)
    tops = swept.where("above is not null")
    if tops.isEmpty():
        return nodes

    # every head adds up what the containers below it report
    turns_above = (F.octet_length("above") / ID).cast("int")
    head = tops.select("*", turns_above.alias("above_depth"), F.explode(F.sequence(F.lit(0), turns_above)).alias("at"))
    ends_here = F.col("depth").isNull() & (F.col("at") == F.col("above_depth"))
    head = head.select(
        F.substring(F.col("above"), F.lit(1), F.col("at") * ID).alias("path"),
        F.when(F.col("at") > 0, F.get("above_words", F.col("at") - 1)).otherwise(0).alias("words"),
        "conv_id", "n_convs", "n_leaves", "saved_tokens",
        F.when(ends_here, F.col("ends_sha256")).alias("ends"),
        # containers right below are children; other children are heads, counted below
        (F.col("depth").isNotNull() & (F.col("at") == F.col("above_depth"))).cast("long").alias("child"),
    )
    heads = stored(
        head.groupBy("path", "words").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_below"), F.max("ends").alias("ends"), F.sum("child").alias("children"),
        ).withColumn("depth", (F.octet_length("path") / ID).cast("long")),
        "trie-heads",
    )
    # what heads save themselves counts for every head above them
    own = (F.col("n_convs") - 1) * F.col("words")
    at = F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("at")
    above = heads.select("path", "depth", own.alias("own"), at).select(
        F.substring(F.col("path"), F.lit(1), F.col("at") * ID).alias("path"), "own", (F.col("at") == F.col("depth") - 1).cast("long").alias("child")
    )
    above = above.groupBy("path").agg(F.sum("own").alias("own"), F.sum("child").alias("child_heads"))
    parents = broadcast_if_small(heads.select(F.col("path").alias("above"), F.col("conv_id").alias("parent")))
    upper = heads.join(above, "path").withColumn("above", F.when(F.col("depth") > 0, F.substring(F.col("path"), F.lit(1), (F.col("depth").cast("int") - 1) * ID)))
    upper = upper.join(parents, "above", "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", (F.col("children") + F.col("child_heads")).alias("n_children"),
        "n_leaves", (F.col("saved_below") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    tops = tops.where("depth is not null").join(parents, "above", "left").withColumn("parent_conv_id", F.col("parent")).select(*names)
    return nodes.union(tops).union(upper)
