"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Each document is the set of its distinct word shingles.  Every tree sends a document down
one path: at each level the document's smallest shingle under that level's hash chooses
the branch.  Similar documents choose alike, so they keep meeting in the same node, while
others part after a few levels.  Nodes that are small enough are compared exhaustively on
bit sketches; larger ones branch again, and in those still large at the last level the sets
not joined up yet are compared block by block.  Independent trees are repeated until a pair at the threshold is
found with the wanted probability.

Sketches only propose groups.  Links are confirmed on the full shingle sets.  A group that
fits one cell is joined up there.  A larger one is dealt to cells that share a few members,
which mostly joins it up; only members still apart from the rest then meet all others.  A
cell returns no more links than it has sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import connected_components, lowest_linked, mix, session_of, shingle_hashes, stored, texts_by_volume, whole_runs, word_hashes
from faunaflow.operators.joins import broadcast_if_small

FIRST_LEVEL, LAST_LEVEL = 3, 6
# a pair of similarity 0.8 meets in one tree at least in 99.9 % of cases: in 10 trees down to
# the first level, and in 23 trees down to the last, for sets in nodes too large to compare
FIRST_TREES, TREES = 10, 23
SKETCH_WORDS = 4
NODE_ROWS = 512
SHARED_MEMBERS = 8
SKETCH_SLACK = 0.13  # 3.5 standard deviations of a 256-bit estimate at similarity 0.8

_SEEDS = mix(np.arange(1, TREES * LAST_LEVEL + SKETCH_WORDS * 64 + 1, dtype=np.uint64)) | np.uint64(1)


def _document_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last, data, starts in texts_by_volume(texts):
        hashes, at = word_hashes(data)
        cuts = np.append(np.searchsorted(at, starts), len(hashes))
        for i in range(last - first):
            s = np.sort(shingle_hashes(hashes[cuts[i] : cuts[i + 1]], words))
            yield s[np.append(True, s[1:] != s[:-1])] if len(s) else s


def _smallest(shingles: np.ndarray) -> np.ndarray:
    """The smallest product of any shingle with each seed."""
    out = np.full(len(_SEEDS), np.uint64(0xFFFFFFFFFFFFFFFF))
    for k in range(0, len(shingles), 2048):
        np.minimum(out, (_SEEDS[:, None] * shingles[None, k : k + 2048]).min(axis=1), out=out)
    return out


def _set_key(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two independent hashes of a whole set."""
    return np.add.reduce(mix(shingles), dtype=np.uint64), np.bitwise_xor.reduce(shingles, dtype=np.uint64)


def _signatures(words: int):
    """Arrow batches of documents to their set size, two set hashes, tree choices and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, keys, chosen, sketches = [], [], [], []
            for s in _document_sets(b.column("text"), words):
                sizes.append(len(s))
                keys.append(_set_key(s))
                low = _smallest(s)
                chosen.append(mix(low[: TREES * LAST_LEVEL]).astype(np.uint32).view(np.int32))
                bits = (mix(low[TREES * LAST_LEVEL :]) & np.uint64(1)).astype(np.uint8)
                sketches.append(np.packbits(bits).view(np.int64))
            if not sizes:
                continue
            sketches, keys = np.array(sketches), np.array(keys).view(np.int64)
            flat = pa.array(np.concatenate(chosen))
            columns = [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1])]
            columns += [pa.FixedSizeListArray.from_arrays(flat, TREES * LAST_LEVEL).cast(pa.list_(pa.int32()))]
            columns += [pa.array(np.ascontiguousarray(sketches[:, k])) for k in range(SKETCH_WORDS)]
            yield pa.RecordBatch.from_arrays(columns, names=SIGNATURE_NAMES)

    return run


SIGNATURE_NAMES = ["doc_id", "n_shingles", "key_1", "key_2", "chosen", *(f"sketch_{k}" for k in range(SKETCH_WORDS))]
SIGNATURE_TYPE = "doc_id long, n_shingles long, key_1 long, key_2 long, chosen array<int>, " + ", ".join(f"sketch_{k} long" for k in range(SKETCH_WORDS))


def _alike(least: float):
    """Rows sorted by node to links between sets whose sketches agree; a spanning set per node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_runs(batches, "cell"):
            cell, node, size = (t.column(c).to_numpy() for c in ("cell", "node", "n_shingles"))
            sketch = np.stack([t.column(f"sketch_{k}").to_numpy() for k in range(SKETCH_WORDS)], 1).view(np.uint64)
            found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for step in range(1, len(cell)):
                at = np.flatnonzero(cell[step:] == cell[:-step])
                if not len(at):
                    break
                to = at + step
                near = np.minimum(size[at], size[to]) >= least * np.maximum(size[at], size[to])
                at, to = at[near], to[near]
                differ = np.bitwise_count(sketch[at] ^ sketch[to]).sum(1, dtype=np.int64)
                ok = 1 - 2 * differ / (64 * SKETCH_WORDS) >= least - SKETCH_SLACK
                found_a.append(at[ok])
                found_b.append(to[ok])
            label = lowest_linked(len(cell), np.concatenate(found_a), np.concatenate(found_b))
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["a", "b"])

    return run


def _candidate_links(sets: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` between sets that meet in a node of a tree and have like sketches.

    Only the groups that links join up matter.  Sets in nodes too large to compare are first
    dealt to small cells, another deal in every tree, which joins up most near copies to one
    part.  From there on only sets of different parts have to meet.
    """
    sketches = sets.select("node", "n_shingles", *(f"sketch_{k}" for k in range(SKETCH_WORDS)))

    def in_trees(nodes: DataFrame, trees: int) -> DataFrame:
        return nodes.select("node", "part", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "chosen")

    rows, found = in_trees(sets.withColumn("part", F.col("node")), FIRST_TREES), None
    for level in range(FIRST_LEVEL, LAST_LEVEL + 1):
        path = [F.element_at("chosen", F.col("tree") * LAST_LEVEL + k + 1) for k in range(level)]
        placed = rows.select("node", "part", "tree", F.xxhash64("tree", *path).alias("cell"))
        shared = placed.groupBy("cell").agg(F.count("*").alias("rows"), (F.min("part") < F.max("part")).alias("apart")).where("apart").drop("apart")
        placed = stored(placed.join(shared, "cell"), "nodes")
        cells = placed.where(F.col("rows") <= NODE_ROWS).select("cell", "node")
        large = placed.where(F.col("rows") > NODE_ROWS)
        if level == FIRST_LEVEL:
            deal = F.pmod(F.xxhash64("node", "cell"), F.ceil(F.col("rows") / NODE_ROWS))
            cells = cells.union(large.select(F.xxhash64("cell", deal), "node"))
        if level == LAST_LEVEL:
            cells = cells.union(_parts_in_blocks(large))
        links = _alike_in_cells(cells, sketches, least)
        found = links if found is None else found.union(links)
        if level == LAST_LEVEL or large.isEmpty():
            return found
        if level == FIRST_LEVEL:
            found = stored(found, "links")
            parts = connected_components(found).withColumnRenamed("id", "node")
            own = large.select("node").distinct().join(sets.select("node", "chosen"), "node").join(parts, "node", "left")
            own = stored(own.select("node", F.coalesce("component_id", "node").alias("part"), "chosen"), "crowded-sets")
            rows = in_trees(own, TREES)
        else:
            rows = large.select("node", "tree").join(own, "node")
    return found


def _parts_in_blocks(large: DataFrame) -> DataFrame:
    """Large cells split so that any two sets of different parts share a cell of two blocks.

    The sets of a cell's largest part, often nearly all, meet the others but not each other.
    """
    sizes = large.groupBy("cell", "part").agg(F.count("*").alias("n")).groupBy("cell")
    rows = large.join(sizes.agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("n")), "cell")
    in_main = F.col("part") == F.col("main")
    main, others = (F.ceil(n * 2 / NODE_ROWS).cast("int") for n in (F.col("n"), F.col("rows") - F.col("n")))
    own = F.when(in_main, others + F.pmod(F.xxhash64("node"), main)).otherwise(F.pmod(F.xxhash64("node"), others)).cast("int")
    met = F.when(in_main, others).otherwise(others + main)
    split = rows.select("cell", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    return split.select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node")


def _alike_in_cells(cells: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    return cells.join(sketches, "node").repartition("cell").sortWithinPartitions("cell").mapInArrow(_alike(least), "a long, b long")


def _exact(words: int):
    """Arrow batches of documents to their full shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                sets = [s.view(np.int64) for s in _document_sets(b.column("text"), words)]
                for k in range(0, len(sets), 500):
                    part = b.slice(k, 500)
                    # documents may share an id: keep the text that the set was made from
                    same = pa.array([int(_set_key(s.view(np.uint64))[0].view(np.int64)) == w for s, w in zip(sets[k : k + 500], part.column("key_1").to_pylist())])
                    columns = [part.column("node"), part.column("grp"), pa.array(sets[k : k + 500], pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["node", "grp", "shingles"]).filter(same)

    return run


def _unsigned(column) -> list[np.ndarray]:
    """The lists of a column as arrays of unsigned integers, without copies."""
    return [v.values.to_numpy().view(np.uint64) for v in column]


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets share, by matrix products over blocks of shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[place]
    order = np.argsort(column, kind="stable")[(column < 0).sum() :]
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, (first, first + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[lo:hi], column[lo:hi] - first] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common


def _join_cells(percent: int):
    """Cells of full sets to links that join up those connected by true links; a spanning set per cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_runs(batches, "cell", 1024):
            cell, node, sets = t.column("cell").to_numpy(), t.column("node").to_numpy(), _unsigned(t.column("shingles"))
            edges = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1 if len(cell) else 0)), len(cell))
            for lo, hi in zip(edges[:-1], edges[1:]):
                both, size = _common_counts(sets[lo:hi]), np.array([len(s) for s in sets[lo:hi]])
                label = lowest_linked(hi - lo, *np.nonzero(100 * both >= percent * (size[:, None] + size - both)))
                linked = np.flatnonzero(label != np.arange(hi - lo))
                yield pa.RecordBatch.from_arrays([pa.array(node[lo:hi][linked]), pa.array(node[lo:hi][label[linked]])], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets share at least ``percent`` % of their union.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id, kept``, one row per input row.

    - Null and blank texts have no shingles and link with nothing; a text of fewer than
      ``words`` words is one shingle.  A-Z count as a-z.
    - Equal sets are one node, whatever their number; repeated rows get the same result.
    - ``component_id`` is the smallest ``doc_id`` of the group, and the row bearing it is
      kept.  A null ``doc_id`` takes part but never names a group unless it has no other:
      then ``component_id`` is null and the row is kept.
    """
    session_of(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words), SIGNATURE_TYPE), "signatures")
    key = ["key_1", "key_2", "n_shingles"]
    firsts = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_doc"))
    firsts = stored(firsts.withColumn("node", F.monotonically_increasing_id()), "sets")
    sketched = [f"sketch_{k}" for k in range(SKETCH_WORDS)]
    # one signature of each set: that of its smallest document, or any where ids are missing or repeated
    sets = stored(
        signed.join(firsts, key).where(F.col("doc_id").eqNullSafe(F.col("first_doc"))).select("node", "key_1", "first_doc", "n_shingles", "chosen", *sketched).dropDuplicates(["node"]),
        "signed-sets",
    )
    loose = connected_components(_candidate_links(sets, percent / 100)).withColumnRenamed("id", "node").withColumnRenamed("component_id", "grp")
    links = _confirmed(texts, sets, stored(loose, "groups"), words, percent)
    parts = connected_components(links).withColumnRenamed("id", "node")
    firsts = firsts.join(parts, "node", "left").withColumn("component", F.coalesce("component_id", "node")).drop("component_id")
    names = firsts.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    firsts = stored(firsts.join(names, "component").select(*key, "component_id"), "named-sets")
    out = signed.select("doc_id", *key).join(firsts, key, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _confirmed(texts: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between sets of one group that hold on the full sets; they span every true component."""
    wanted = broadcast_if_small(groups.join(sets, "node").select("node", "grp", "key_1", "first_doc"))
    chosen = texts.join(wanted, texts.doc_id.eqNullSafe(wanted.first_doc)).select("node", "grp", "key_1", "text")
    full = stored(chosen.mapInArrow(_exact(words), "node long, grp long, shingles array<long>").dropDuplicates(["node"]), "full-sets")
    sized = full.join(groups.groupBy("grp").agg(F.count("*").alias("members")), "grp")
    cells = F.ceil(F.col("members") / NODE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), cells).cast("int")
    # a few members of a large group are in all its cells
    shared = (cells > 1) & (F.pmod(F.xxhash64("node", F.lit("shared")), F.col("members")) < SHARED_MEMBERS)
    dealt = F.explode(F.when(shared, F.sequence(F.lit(0), cells - 1)).otherwise(F.array(own)))
    links = _linked_in_cells(sized.select("grp", dealt.alias("own"), "node", "shingles"), ["grp", "own"], percent)
    large = sized.where(F.col("members") > NODE_ROWS)
    if large.isEmpty():
        return links
    links = stored(links, "cell-links")
    parts = connected_components(links.join(large.select(F.col("node").alias("a")), "a", "left_semi"))
    large = large.join(parts.select(F.col("id").alias("node"), F.col("component_id").alias("part")), "node", "left").withColumn("part", F.coalesce("part", "node"))
    large = stored(large.select("grp", "node", "part", "members", "shingles"), "large-groups")
    most = large.groupBy("grp", "part").agg(F.count("*").alias("n")).groupBy("grp").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("n"))
    most = most.where(F.col("all") > F.col("n")).select("grp", "main", (F.col("all") - F.col("n")).alias("apart"))
    apart = large.join(most, "grp")
    block = NODE_ROWS // 2

    def spread(n: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(n) / block)).cast("long")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(n) / block).cast("long") - 1))

    # each set that is apart meets every member of its group, in cells of two blocks
    mine = apart.where("part <> main").select("grp", spread("apart").alias("i"), every("members").alias("j"), "node", "shingles")
    others = apart.select("grp", every("apart").alias("i"), spread("members").alias("j"), "node", "shingles")
    return links.union(_linked_in_cells(mine.union(others), ["grp", "i", "j"], percent))


def _linked_in_cells(rows: DataFrame, cell: list[str], percent: int) -> DataFrame:
    cells = rows.select(F.xxhash64(*cell).alias("cell"), "node", "shingles")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_join_cells(percent), "a long, b long")
