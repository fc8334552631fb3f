"""Near-duplicate vectors by navigable small-world graphs, one to a shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.scratch import Scratch
from tessera.session import read_table

LEAST_COSINE = 0.93
SHARD_VECTORS = 8192
#: Links of a node in each layer, and the beam that finds them.
DEGREE = 24
BUILD_BEAM = 48
FIRST_BEAM = 32
#: Vectors for which a shard's search is compared with a full scan, and the share of links to be found.
AUDITED = 128
LEAST_RECALL = 0.999
BATCH = 256
#: Found by single-precision search; double precision decides.
SLACK = 1e-4


class SmallWorld:
    """Hierarchical navigable small-world graph over unit vectors.

    ``layers[0]`` links all nodes; each higher layer links a random part of the one below.
    Nodes are inserted in batches.  A row of a layer holds a node's links, -1 for none.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        if layers is not None:
            self.layers = layers
            return
        n = len(vectors)
        levels = (-np.log(1 - np.random.default_rng(3).random(n)) / np.log(DEGREE)).astype(int)
        levels[0] = levels.max()  # where every search starts
        self.layers = [np.full((n, DEGREE), -1, np.int32) for _ in range(levels[0] + 1)]
        at, size = 0, 32
        while at < n:
            self._insert(np.arange(at, min(n, at + size)), levels)
            at, size = at + size, min(BATCH, size * 2)

    def _insert(self, new: np.ndarray, levels: np.ndarray) -> None:
        queries = self.vectors[new]
        among = queries @ queries.T
        np.fill_diagonal(among, -2)
        entry = np.zeros((len(new), 1), np.int32)
        for level in range(len(self.layers) - 1, -1, -1):
            own = np.flatnonzero(levels[new] >= level)
            if new[0]:
                found, cosines = self._search(queries, entry, level, BUILD_BEAM)
                entry = found[:, :4]
            else:
                found, cosines = np.full((len(new), 1), -1, np.int32), np.full((len(new), 1), -2, np.float32)
            if not len(own):
                continue
            beside = np.argsort(-among[np.ix_(own, own)], axis=1)[:, :DEGREE]
            nodes = np.concatenate([found[own], new[own][beside].astype(np.int32)], 1)
            near = np.concatenate([cosines[own], np.take_along_axis(among[np.ix_(own, own)], beside, 1)], 1)
            self.layers[level][new[own]] = self._diverse(nodes, near)
            self._link_back(new[own], level)

    def _diverse(self, nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Up to DEGREE of each row's nodes: those nearer to it than to a node already taken, then the nearest."""
        order = np.argsort(-cosines, axis=1)[:, : 2 * DEGREE]
        nodes, cosines = np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)
        real = (nodes >= 0) & (cosines > -2)
        vectors = self.vectors[nodes]
        between = vectors @ vectors.transpose(0, 2, 1)
        taken = np.zeros(nodes.shape, bool)
        for i in range(nodes.shape[1]):
            apart = ~(taken & (between[:, i] > cosines[:, i, None])).any(1)
            taken[:, i] = real[:, i] & apart
        first = np.argsort(np.where(taken, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :DEGREE]
        chosen = np.where(np.take_along_axis(real, first, 1), np.take_along_axis(nodes, first, 1), -1)
        return np.pad(chosen, ((0, 0), (0, DEGREE - chosen.shape[1])), constant_values=-1)

    def _link_back(self, new: np.ndarray, level: int) -> None:
        """Let the nodes that ``new`` ones link to consider them in turn."""
        links = self.layers[level][new]
        source, target = np.repeat(new, DEGREE), links.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        cosines = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-cosines, target))
        source, target, cosines = source[order], target[order], cosines[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        row, kept = np.repeat(np.arange(len(nodes)), counts), place < DEGREE
        offered = np.full((len(nodes), DEGREE), -1, np.int32)
        offered[row[kept], place[kept]] = source[kept]
        for at in range(0, len(nodes), BATCH):
            part = nodes[at : at + BATCH]
            present = self.layers[level][part]
            more = offered[at : at + BATCH]
            more = np.where((more[:, :, None] == present[:, None]).any(2), -1, more)
            both = np.concatenate([present, more], 1)
            near = np.einsum("nd,nkd->nk", self.vectors[part], self.vectors[both])
            self.layers[level][part] = self._diverse(both, np.where(both >= 0, near, -2))

    def _search(self, queries: np.ndarray, entry: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes of a layer for each query, best first, found from ``entry`` on."""
        n, links = len(queries), self.layers[level]
        seen = np.zeros((n, len(self.vectors)), np.int32)
        nodes = np.full((n, beam), -1, np.int32)
        cosines = np.full((n, beam), -2, np.float32)
        spent = np.ones((n, beam), bool)
        rows, offered = np.arange(n), entry
        while True:
            place = np.arange(1, offered.shape[1] + 1, dtype=np.int32)
            fresh = (offered >= 0) & (seen[rows[:, None], offered] == 0)
            # A node offered twice to a query counts once: the last mark wins.
            r, c = np.nonzero(fresh)
            seen[rows[r], offered[r, c]] = place[c]
            fresh[r, c] = seen[rows[r], offered[r, c]] == place[c]
            near = np.einsum("nd,nkd->nk", queries[rows], self.vectors[offered])
            all_nodes = np.concatenate([nodes[rows], offered], 1)
            all_near = np.concatenate([cosines[rows], np.where(fresh, near, -2)], 1)
            all_spent = np.concatenate([spent[rows], ~fresh], 1)
            best = np.argsort(-all_near, axis=1)[:, :beam]
            nodes[rows] = np.take_along_axis(all_nodes, best, 1)
            cosines[rows] = np.take_along_axis(all_near, best, 1)
            spent[rows] = np.take_along_axis(all_spent, best, 1)
            rows = rows[~spent[rows].all(1)]
            if not len(rows):
                break
            # The best few nodes not yet followed; beams are sorted, so the first ones.
            follow = np.argsort(spent[rows], axis=1, kind="stable")[:, :4]
            open_ = ~np.take_along_axis(spent[rows], follow, 1)
            spent[rows[:, None], follow] = True
            offered = links[np.take_along_axis(nodes[rows], follow, 1)]
            offered = np.where(open_[..., None], offered, -1).reshape(len(rows), -1)
        return np.where(cosines > -2, nodes, -1), cosines

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), np.int32)
        for level in range(len(self.layers) - 1, 0, -1):
            entry = self._search(queries, entry, level, 8)[0][:, :4]
        return self._search(queries, entry, 0, beam)

    def links(self, queries: np.ndarray, least: float) -> np.ndarray:
        """Which nodes have a cosine of ``least`` or more with each query, as a table of booleans.

        The beam is doubled until an audit of some queries against a full scan finds
        LEAST_RECALL of their links, and for each query whose beam holds nothing but
        links.  A beam as wide as the graph is a full scan.
        """
        n, found = len(self.vectors), np.zeros((len(queries), len(self.vectors)), bool)
        audited = np.arange(len(queries))[:: max(1, len(queries) // AUDITED)]
        truth = queries[audited] @ self.vectors.T >= least
        todo, beam, checked = np.arange(len(queries)), FIRST_BEAM, False
        while len(todo):
            crowded = []
            for at in range(0, len(todo), BATCH):
                part = todo[at : at + BATCH]
                if 4 * beam >= n:
                    found[part] = queries[part] @ self.vectors.T >= least
                    continue
                nodes, cosines = self.search(queries[part], beam)
                row, column = np.nonzero(cosines >= least)
                found[part[row], nodes[row, column]] = True
                crowded.append(part[cosines[:, -1] >= least])
            rest = np.concatenate(crowded) if crowded else todo[:0]
            if not checked:
                settled = ~np.isin(audited, rest)
                checked = 4 * beam >= n or (found[audited] & truth)[settled].sum() >= LEAST_RECALL * truth[settled].sum()
            todo, beam = rest if checked else np.arange(len(queries)), beam * 2
        return found


def _shard(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def distinct_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different vectors in order of appearance, and which of them each row is.

    Graphs hold one node for each: copies would fill each other's links, and be lost beyond DEGREE of them.
    """
    places: dict[bytes, int] = {}
    which = np.array([places.setdefault(vector.tobytes(), len(places)) for vector in vectors + 0.0])  # no negative zeros
    return vectors[np.unique(which, return_index=True)[1]], which


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the ids and vectors of a shard, and the graph of its distinct vectors."""
    rows = rows.sort_values("vec_id", kind="stable")
    vectors = _shard(rows["vector"])
    unit = vectors / np.linalg.norm(vectors / np.abs(vectors).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(1, keepdims=True)
    graph = SmallWorld(distinct_vectors(unit.astype(np.float32))[0])
    first = rows.iloc[0]
    return pd.DataFrame(
        {
            "label": [first["label"]], "width": [first["width"]], "shard": [first["shard"]], "shards": [first["shards"]],
            "ids": [rows["row_id"].to_numpy(np.int64).tobytes()], "unit": [unit.tobytes()],
            "layers": [np.stack(graph.layers).tobytes()], "n": [len(rows)],
        }
    )


SHARD_SCHEMA = "label string, width int, shard int, shards int, ids binary, unit binary, layers binary, n int"


def _spanning_links(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each node with a link, the smallest node that it reaches through ``links`` (a row for each of ``a``)."""
    waiting = links.any(1)
    while waiting.any():
        rows = np.zeros(len(a), bool)
        rows[np.argmax(waiting)] = True
        new_rows, columns = rows, np.zeros(len(b), bool)
        while new_rows.any():
            new_columns = links[new_rows].any(0) & ~columns
            columns |= new_columns
            new_rows = links[:, new_columns].any(1) & ~rows
            rows = rows | new_rows
        waiting &= ~rows
        members = np.union1d(a[rows], b[columns])
        yield from ((int(x), int(members[0])) for x in members)


def link_shards(pair: pd.DataFrame, least: float = LEAST_COSINE) -> pd.DataFrame:
    """Links between two shards, or within one: ``row_id, n_links, root``.

    Each shard's distinct vectors are searched in the other's graph; what is found holds for all
    their copies, and its cosine is verified in double precision.  A vector's links are counted, not listed.
    """
    shards = []
    for row in pair.sort_values("shard").itertuples():
        unit = np.frombuffer(row.unit).reshape(row.n, row.width)
        distinct, which = distinct_vectors(unit.astype(np.float32))
        layers = list(np.frombuffer(row.layers, np.int32).reshape(-1, len(distinct), DEGREE))
        shards.append((np.frombuffer(row.ids, np.int64), unit, which, SmallWorld(distinct, layers)))
    (a, unit_a, which_a, graph_a), (b, unit_b, which_b, graph_b) = shards[0], shards[-1]
    links = graph_b.links(graph_a.vectors, least - SLACK)
    links |= (links if len(shards) == 1 else graph_a.links(graph_b.vectors, least - SLACK)).T
    links = links[which_a][:, which_b]
    for at in range(0, len(a), BATCH):
        row, column = np.nonzero(links[at : at + BATCH])
        for part in range(0, len(row), 1 << 16):
            r, c = row[part : part + (1 << 16)] + at, column[part : part + (1 << 16)]
            links[r, c] = np.einsum("nd,nd->n", unit_a[r], unit_b[c]) >= least
    if len(shards) == 1:
        np.fill_diagonal(links, False)
    counts = dict(zip(a.tolist(), links.sum(1).tolist()))
    if len(shards) == 1:
        # A linked vector reaches itself, so that rows and columns of a group are the same.
        np.fill_diagonal(links, links.any(1))
    if len(shards) == 2:
        counts |= dict(zip(b.tolist(), links.sum(0).tolist()))
    roots = pd.DataFrame(_spanning_links(links, a, b), columns=["row_id", "root"], dtype="int64")
    roots["n_links"] = roots["row_id"].map(counts).astype("int64")
    return roots


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Rows of one label are linked at a cosine of ``least`` or more.  Each label's vectors
    are dealt by a hash of their id into shards of about SHARD_VECTORS; every vector is
    searched in every shard of its label, each pair of shards being a task.
    ``component_id`` is the smallest ``vec_id`` that can be reached by links, itself included.
    Vectors that are null, of zero length, or have null or non-finite components link with
    nothing, nor do those without a label or an id, or of different widths.  Rows that repeat a ``vec_id``
    are taken once, with their smallest vector.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    ids = vectors.select("vec_id").distinct()
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = (
        vectors.select(F.col("vec_id").alias("row_id"), F.col("label").cast("string").alias("label"), values.alias("vector"))
        .where("row_id is not null and label is not null and size(vector) > 0")
        .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
        .groupBy("row_id")
        .agg(F.min(F.struct("label", "vector")).alias("v"))
        .select("row_id", "v.*", F.size("v.vector").alias("width"))
    )
    usable = scratch.keep(usable, "usable")
    sizes = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    dealt = usable.join(sizes, ["label", "width"]).withColumn("shard", F.expr("cast(pmod(xxhash64(row_id), shards) as int)"))
    dealt = dealt.withColumn("vec_id", F.col("row_id"))
    shards = scratch.keep(dealt.groupBy("label", "width", "shard").applyInPandas(build_shard, SHARD_SCHEMA), "shards")
    pairs = shards.withColumn("other", F.explode(F.expr("sequence(0, shards - 1)"))).withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    found = pairs.groupBy("label", "width", "low", "high").applyInPandas(
        lambda pair: link_shards(pair, least), "row_id long, root long, n_links long"
    )
    found = scratch.keep(found, "links")
    scratch.drop("shards")
    counts = found.groupBy("row_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("row_id").alias("a"), F.col("root").alias("b")), scratch)
    linked = counts.join(groups.withColumnRenamed("node", "row_id"), "row_id")
    return ids.join(linked, ids["vec_id"] == linked["row_id"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
