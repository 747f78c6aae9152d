"""Seeded Lloyd K-Means on sparse features, distributed over Spark.

Runs whose centroids fit into a task work on compact vectors, see
:mod:`topiclens.operators.vectors`.  Larger and resumable ones work as follows.

Data layout
-----------
* features ``X``: rows ``(by..., doc, term, w)`` with non-zero weights,
  written once as a table bucketed by ``(by..., doc)``;
* an assignment: ``(by..., doc, xn, cl, was, up, lo)`` with xn = |x|^2, the
  cluster now and before, and bounds on the distances to the document's own
  centroid and to all others.  It holds every document, those without terms
  (the zero vector) included, and is bucketed like ``X``;
* centroids ``C``: one row per ``(by..., term)`` holding an array of k
  weights, one slot per cluster, so a document meets each of its terms once
  rather than once per cluster.

A pass first widens each document's bounds by as much as the centroids moved.
Only documents that could be nearer to another centroid now are joined with
``C`` on the term, which gives their ``w * c[j]`` sums.  ``C`` is broadcast only
when its measured size is under a limit; otherwise the join shuffles on the term
and adaptive execution splits hot terms.  Then the weights of documents that
changed their cluster are added to one centroid and taken from another.  Late
passes so read few documents, and a run or group that has settled reads none.

``X`` and the assignments are bucketed on the document key, so they are joined and
summed without a shuffle; the only exchange per pass is the partially aggregated
centroid update.  Every pass is written, which cuts lineage and survives
executor loss; a run with a state folder resumes where it left off.

Squared distance is |x|^2 + |c_j|^2 - 2 x.c_j, clamped at 0; the nearest
centroid wins and equal distances go to the lower cluster id.  An empty
cluster keeps its previous centroid.  Runs for many groups (``by``) go
through one loop; each group has its own N, seeds and centroids, and may
use its own k (``k_col``) within the same number of slots.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topiclens.functions.text import newline_to_space
from topiclens.operators.features import TermWeights
from topiclens.operators.vectors import Centroids, DocumentVectors
from topiclens.session import new_run_dir, shuffle_partitions

DEFAULT_SEED = 20181031
# Estimated bytes per centroid row beyond its k doubles (term and overhead).
_ROW_OVERHEAD = 64
DEFAULT_BROADCAST_LIMIT = 128 << 20
#: Distances may be off by this share of the vectors' lengths; closer calls are computed.
ROUNDING = 1e-6
#: Centroids are counted from all documents if at least one in so many moved.
RECOUNT_SHARE = 3
#: Most centroids of all groups together; the driver keeps a few numbers for each.
MOST_CENTROIDS = 2_000_000
_LOG_SCHEMA = "pass int, moved long, wssse double, sizes array<long>"


@dataclass
class LloydResult:
    """Outputs of a seeded K-Means run.

    ``assignments``: (by..., doc, cluster_id, sq_dist), the final assignment;
    ``centroids``: (by..., cluster_id, term, weight), non-zero final weights;
    ``trace``: (by..., pass, moved, wssse), one row per assignment pass;
    ``runs``: (by..., passes, converged, empty) per group;
    ``finished``: False when the pass budget ran out before the end.
    """

    assignments: DataFrame | None
    centroids: DataFrame | None
    trace: DataFrame
    runs: DataFrame | None
    finished: bool
    state_dir: str


def seed_documents(docs: DataFrame, k: int, seed: int | Column = DEFAULT_SEED, by: Sequence[str] = (),
                   doc: str = "review_id", text: str = "text") -> DataFrame:
    """``(by..., cluster_id, doc)``: the k starting documents per group.

    Candidates are the distinct non-null texts after CR/LF become spaces,
    ordered by the hex MD5 of ``"<seed>:<text>"``; each chosen text's
    document is its smallest key.  Only the 32-character digest and the key
    are shuffled, and the per-group top-k is limited before the exchange.
    """
    t = newline_to_space(text)
    h = F.md5(F.concat(F.lit(seed).cast("string"), F.lit(":"), t))
    cands = (docs.where(F.col(text).isNotNull()).select(*by, h.alias("_h"), F.col(doc))
             .groupBy(*by, "_h").agg(F.min(doc).alias(doc)))
    w = Window.partitionBy(*by).orderBy("_h") if by else Window.orderBy("_h")
    return (cands.withColumn("cluster_id", F.row_number().over(w)).where(F.col("cluster_id") <= k)
            .select(*by, F.col("cluster_id").cast("int"), doc))


def require_seeds(seeds: DataFrame, k: int) -> None:
    """Raise ``ValueError`` when a single corpus has fewer than k distinct texts."""
    n = seeds.count()
    if n < k:
        raise ValueError(f"only {n} distinct seed texts for k={k}")


def check_arguments(k: int, max_iter: int) -> None:
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    if max_iter is None or max_iter < 1:
        raise ValueError("max_iter must be at least 1")


def _array(items: Iterable) -> str:
    """An SQL array of expressions or numbers.

    Expressions over many slots are written as SQL: as Column objects they take longer to build than to run.
    """
    return f"array({', '.join(f'{v!r}D' if isinstance(v, float) else str(v) for v in items)})"


def _farthest_other(shift: list[float], runs: list[range]) -> list[float]:
    """For each slot, how far the farthest-moving other centroid of its run moved."""
    found = []
    for run in runs:
        first, second = (sorted((shift[j] for j in run), reverse=True) + [0.0])[:2]
        found += [second if shift[j] == first else first for j in run]
    return found


class LloydKMeans:
    """One seeded K-Means run, one per group, or several with their own k over the same documents.

    ``features``: (by..., doc, term, weight), or ``TermWeights``; ``documents``: (by..., doc) for
    every document; ``seeds``: (by..., cluster_id, doc), or ``initial``:
    starting centroids as (by..., cluster_id, term, weight).  With a list of
    ``k`` each run owns as many slots of the centroid array, and ``seeds`` has a column
    ``run`` that indexes the list.  ``state_dir`` keeps per-pass state of a single
    run; a later run with the same ``state_dir`` resumes.
    """

    def __init__(self, features: DataFrame | TermWeights, documents: DataFrame, seeds: DataFrame | None, k: int | Sequence[int],
                 max_iter: int, by: Sequence[str] = (), doc: str = "review_id",
                 k_col: Column | None = None, state_dir: str | None = None,
                 buckets: int | None = None, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                 initial: DataFrame | None = None):
        self.ks = [k] if isinstance(k, int) or k is None else list(k)
        for each in self.ks:
            check_arguments(each, max_iter)
        if state_dir and (by or len(self.ks) > 1):
            raise ValueError("only a single run keeps resumable state")
        self.spark: SparkSession = documents.sparkSession
        self.by, self.doc = list(by), doc
        self.keys = [*self.by, doc]
        self.k, self.max_iter = sum(self.ks), max_iter
        self.runs = [range(sum(self.ks[:r]), sum(self.ks[:r + 1])) for r in range(len(self.ks))]
        self.k_col = k_col if k_col is not None else F.lit(self.k)
        self.resumable = state_dir is not None
        self.state_dir = (state_dir or new_run_dir(self.spark, "lloyd")).rstrip("/")
        self.session_dir = f"{self.state_dir}/session-{uuid.uuid4().hex[:8]}"
        self.database: str | None = None
        self.nb = buckets or shuffle_partitions(self.spark)
        self.broadcast_limit = broadcast_limit
        self._features, self._documents, self._seeds, self._initial = features, documents, seeds, initial
        self._log: list[tuple] = []  # (*by, pass, moved, wssse, sizes) of the first run of every group
        self.X = self.D = None

    # ------------------------------------------------------------------ storage
    def _store(self, df: DataFrame, path: str | None = None, bucketed: bool = True, parts: str | None = None) -> DataFrame:
        """Write a table, bucketed by document; one without a ``path`` is removed by ``close``."""
        if self.database is None:
            self.database = f"topiclens_{uuid.uuid4().hex[:12]}"
            self.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{self.session_dir}/tables'")
        table = f"{self.database}.t{uuid.uuid4().hex[:12]}"
        writer = df.repartition(self.nb, *self.keys).write if bucketed else df.write
        writer = writer.format("parquet").mode("overwrite")
        writer = writer.bucketBy(self.nb, *self.keys) if bucketed else writer
        writer = writer.partitionBy(parts) if parts else writer
        (writer.option("path", path) if path else writer).saveAsTable(table)
        return self.spark.table(table)

    def _save(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Remove the tables that only this run needed; results and resumable state stay."""
        if self.database:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
            self.database = None

    # ---------------------------------------------------------------- preparing
    def _rows(self) -> DataFrame:
        """``(by..., doc, term, w)``: the features other than 0."""
        x = self._features.rows(self.keys) if isinstance(self._features, TermWeights) else self._features
        return x.select(*self.keys, "term", F.col("weight").cast("double").alias("w")).where(F.col("w") != 0)

    def prepare(self) -> None:
        self.X = self._store(self._rows())
        xn = self.X.groupBy(*self.keys).agg(F.sum(F.col("w") * F.col("w")).alias("xn"))
        none = len(self.ks)
        self.D = self._store(
            self._documents.select(*self.keys).join(xn, self.keys, "left")
            .select(*self.keys, F.coalesce("xn", F.lit(0.0)).alias("xn"), F.lit([0] * none).alias("cl"),
                    F.lit([0] * none).alias("was"), F.lit([float("inf")] * none).alias("up"),
                    F.lit([0.0] * none).alias("lo")))
        totals = self.D.groupBy(*self.by).agg(F.count(F.lit(1)).alias("docs"),
                                              F.coalesce(F.sum("xn"), F.lit(0.0)).alias("total"))
        self.n_groups = totals.count() if self.by else 1
        if self.n_groups * self.k > MOST_CENTROIDS:
            raise ValueError(f"{self.n_groups} groups of {self.k} centroids are too many for one run; split them")
        self.groups = self._by_group(totals.collect())
        self.n_docs = sum(row["docs"] for row in self.groups.values())

    def _by_group(self, rows: Iterable[Row]) -> dict[tuple, dict]:
        """Rows by their group; a single corpus is the group ``()``."""
        return {tuple(row[c] for c in self.by): row.asDict() for row in rows}

    def initial_centroids(self) -> DataFrame:
        """``(by..., term, c)`` with one weight per slot."""
        if self._initial is not None:
            return centroid_table(self._initial, self.k, self.by)
        first = F.lit([run.start for run in self.runs])[F.col("run")] if len(self.runs) > 1 else F.lit(0)
        seeds = self._seeds.select(*self.keys, (first + F.col("cluster_id")).alias("cluster_id"))
        return centroid_table(self.X.withColumnRenamed("w", "weight").join(seeds, self.keys), self.k, self.by)

    # --------------------------------------------------- figures of every slot
    def _attach(self, df: DataFrame, figures: dict[tuple, dict]) -> DataFrame:
        """Add per-slot figures as arrays: constants for one corpus, a joined table for groups."""
        if not self.by:
            return df.withColumns({name: F.expr(_array(values)) for name, values in figures[()].items()})
        names = list(next(iter(figures.values()), {"cn": []}))
        kinds = [f"`{c}` {self.X.schema[c].dataType.simpleString()}" for c in self.by]
        kinds += [f"{name} array<{'long' if name in ('sizes', 'changed', 'before') else 'double'}>" for name in names]
        table = self.spark.createDataFrame([(*key, *[each[name] for name in names]) for key, each in figures.items()],
                                           ", ".join(kinds))
        small = self.n_groups * self.k * len(names) * 8 <= self.broadcast_limit
        return df.join(F.broadcast(table) if small else table, self.by)

    def _save_centroids(self, C: DataFrame, path: str | None) -> tuple[DataFrame, int, dict[tuple, dict]]:
        """Write ``(by..., term, c, step)``; return the table, its number of rows and the norms of every group.

        ``cn`` is |c_j|^2 and ``step`` the squared distance to the previous centroid, per slot.
        """
        if "step" not in C.columns:
            C = C.withColumn("step", F.expr(_array([0.0] * self.k)))
        sums = [F.expr(_array(f"coalesce(sum({value.format(j)}), 0D)" for j in range(self.k))).alias(name)
                for name, value in (("cn", "c[{0}] * c[{0}]"), ("step", "step[{0}]"))]
        seen = Observation(f"centroids_{uuid.uuid4().hex[:8]}")
        C = C.observe(seen, F.count(F.lit(1)).alias("rows"), *([] if self.by else sums))
        C = C if self.by else C.drop("step")
        table = self._save(C, path) if path else self._store(C, bucketed=False)
        norms = self._by_group(table.groupBy(*self.by).agg(*sums).collect()) if self.by else {(): seen.get}
        zeros = {"cn": [0.0] * self.k, "step": [0.0] * self.k}
        return table, int(seen.get.get("rows") or 0), {key: {name: norms.get(key, zeros).get(name) or zeros[name]
                                                             for name in zeros} for key in self.groups}

    def _start(self, C: DataFrame, path: str | None = None) -> tuple[DataFrame, int, dict[tuple, dict]]:
        """Write the first centroids; all documents have to be compared with them."""
        table, rows, norms = self._save_centroids(C, path)
        return table, rows, {key: {"cn": each["cn"], "sizes": [0] * self.k} for key, each in norms.items()}

    def vectors(self) -> DocumentVectors | None:
        """The documents as compact vectors, or None if the centroids are too large for a task."""
        x = self._features if isinstance(self._features, TermWeights) else self._rows()
        found = DocumentVectors(x, self._documents, self.by, self.doc, self.runs, self.k_col,
                                lambda df: self._store(df, bucketed=False), self.broadcast_limit, self._initial)
        self._terms = found.terms
        return found if found.fits() and found.prepare(MOST_CENTROIDS) else None

    def _first_slots(self) -> DataFrame:
        """``(by..., doc, slot)`` of the seeds, slots from 0."""
        first = F.lit([run.start for run in self.runs])[F.col("run")] if len(self.runs) > 1 else F.lit(0)
        return self._seeds.select(*self.keys, (first + F.col("cluster_id") - 1).alias("slot"))

    # ------------------------------------------------------------------ a pass
    def _dots(self, C: DataFrame, rows: int, docs: DataFrame | None = None, slots: Sequence[int] | None = None) -> DataFrame:
        """(by..., doc, d): products with the centroid of every slot, for some documents or all."""
        x = self.X if docs is None else self.X.join(docs.select(*self.keys).hint("shuffle_hash"), self.keys, "left_semi")
        small = rows * (self.k * 8 + _ROW_OVERHEAD) <= self.broadcast_limit
        side = C.select(*self.by, "term", "c")
        j = x.join(F.broadcast(side) if small else side, [*self.by, "term"])
        slots = range(self.k) if slots is None else slots
        return j.groupBy(*self.keys).agg(
            F.expr(_array(f"sum(w * c[{i}])" if i in slots else "0D" for i in range(self.k))).alias("d"))

    @staticmethod
    def _squared(slot: int) -> str:
        return f"greatest(0D, xn + cn[{slot}] - 2 * coalesce(d[{slot}], 0D))"

    def _by_distance(self, r: int) -> Column:
        """The centroids of one run as (sq, cid), nearest first and equal ones by id."""
        return F.expr("sort_array(" + _array(
            f"struct(if({i} <= _k, {self._squared(j)}, double('Infinity')) AS sq, {i} AS cid)"
            for i, j in enumerate(self.runs[r], 1)) + ")")

    def _sq_columns(self, C: DataFrame, rows: int, figures) -> DataFrame:
        """(by..., doc, _k, xn, sq) where sq is the array of squared distances to each slot."""
        base = self._attach(self.D, figures).join(self._dots(C, rows), self.keys, "left")
        return base.select(*self.keys, self.k_col.alias("_k"), "xn",
                           F.expr(_array(self._squared(j) for j in range(self.k))).alias("sq"))

    def distances(self, C: DataFrame, rows: int, figures) -> DataFrame:
        """(by..., doc, cluster_id, sq_dist, dist) for every document and valid cluster."""
        e = self._sq_columns(C, rows, figures).select(*self.keys, "_k", F.posexplode("sq").alias("pos", "sq_dist"))
        return (e.where(F.col("pos") < F.col("_k"))
                .select(*self.keys, (F.col("pos") + 1).cast("int").alias("cluster_id"),
                        "sq_dist", F.sqrt("sq_dist").alias("dist")))

    def _bounds(self, prev: DataFrame, figures, live: Sequence[int]) -> DataFrame:
        """``prev`` with its bounds after the last update, and ``far``: whether a document could change its cluster.

        ``up`` is at least the distance to the document's own centroid and ``lo`` at most that to any other.
        Each grows or shrinks by as much as those centroids moved.
        """
        at = [f"cl[{r}] + {run.start - 1}" for r, run in enumerate(self.runs)]
        a = self._attach(prev, figures).select(
            *self.keys, "xn", "cl", "cn", "shift",
            F.expr(_array(f"up[{r}] + shift[{slot}]" for r, slot in enumerate(at))).alias("up"),
            F.expr(_array(f"lo[{r}] - others[{slot}]" for r, slot in enumerate(at))).alias("lo"),
            F.expr(f"{ROUNDING} * (sqrt(xn) + sqrt(array_max(cn)))").alias("slack"))
        far = " OR ".join(f"up[{r}] + slack >= lo[{r}]" for r in live)
        return a.withColumn("far", F.expr(f"array_max(shift) > 0 AND ({far})")).drop("shift", "slack")

    def assignment(self, prev: DataFrame, C: DataFrame, rows: int, figures, live: Sequence[int] | None = None) -> DataFrame:
        """(by..., doc, xn, cl, was, up, lo): each document's nearest centroid in every run.

        ``was`` is the cluster before.  Only documents whose bounds leave a choice are compared with
        the centroids; before the first update that is every document.
        """
        live = range(len(self.runs)) if live is None else live
        slots = [j for r in live for j in self.runs[r]]
        if all("shift" in each for each in figures.values()):
            a = self._bounds(prev, figures, live)
            dots = self._dots(C, rows, a.where("far"), slots)
        else:
            a = self._attach(prev, figures).withColumn("far", F.lit(True))
            dots = self._dots(C, rows, slots=slots)
        a = a.join(dots, self.keys, "left").withColumn("_k", self.k_col)
        a = a.select(*self.keys, "xn", "cl", "up", "lo", "far", *[self._by_distance(r).alias(f"near{r}") for r in live])
        cl, up, lo = ([f"{name}[{r}]" for r in range(len(self.runs))] for name in ("cl", "up", "lo"))
        for r in live:
            second = f"sqrt(near{r}[1].sq)" if self.ks[r] > 1 else "double('Infinity')"
            cl[r] = f"if(far, near{r}[0].cid, {cl[r]})"
            up[r] = f"if(far, sqrt(near{r}[0].sq), {up[r]})"
            lo[r] = f"if(far, {second}, {lo[r]})"
        return a.select(*self.keys, "xn", F.expr(_array(cl)).alias("cl"), F.col("cl").alias("was"),
                        F.expr(_array(up)).alias("up"), F.expr(_array(lo)).alias("lo"))

    def _counts(self) -> list[Column]:
        """Documents that moved in each run and in any, and each slot's members and changes."""
        runs = range(len(self.runs))
        slots = [(r, i) for r in runs for i, _ in enumerate(self.runs[r], 1)]
        return [F.expr(_array(f"count_if(cl[{r}] != was[{r}])" for r in runs)).alias("moved"),
                F.expr("count_if(cl != was)").alias("any"),
                F.expr(_array(f"count_if(cl[{r}] = {i})" for r, i in slots)).alias("sizes"),
                F.expr(_array(f"count_if((cl[{r}] = {i}) != (was[{r}] = {i}))" for r, i in slots)).alias("changed")]

    def _save_assignment(self, A: DataFrame, path: str | None = None) -> tuple[DataFrame, dict[tuple, dict]]:
        """Write an assignment; return it with the counts of every group."""
        if self.by:
            table = self._store(A, path)
            return table, self._by_group(table.groupBy(*self.by).agg(*self._counts()).collect())
        seen = Observation(f"moves_{uuid.uuid4().hex[:8]}")
        table = self._store(A.observe(seen, *self._counts()), path)
        return table, {(): seen.get}

    def update(self, A: DataFrame, C_prev: DataFrame, rows: int, counts, before, recount: bool,
               live: Sequence[int] | None = None) -> DataFrame:
        """New centroids (by..., term, c, step): members' mean per slot; an empty slot keeps its weights.

        Without ``recount`` only documents that moved are read: their weights are added
        to the sums of their new cluster and taken from those of the old one.
        """
        docs = A.select(*self.keys, "cl", "was")
        member = self.X.join((docs if recount else docs.where("cl != was")).hint("shuffle_hash"), self.keys)
        share = "sum(if(cl[{0}] = {1}, w, 0D))" if recount else "sum(if(cl[{0}] = {1}, w, 0D) - if(was[{0}] = {1}, w, 0D))"
        settled = set() if recount or live is None else set(range(len(self.runs))) - set(live)
        sums = member.groupBy(*self.by, "term").agg(F.expr(_array(
            "0D" if r in settled else share.format(r, i) for r, run in enumerate(self.runs) for i, _ in enumerate(run, 1)))
            .alias("s"))
        old = C_prev.select(*self.by, "term", F.col("c").alias("old"))
        if recount:
            both, mean, kept = old.join(sums, [*self.by, "term"], "full"), "d", "sizes[j] = 0"
        else:
            # Every document has been counted before, so its terms have their rows.
            few = rows * (self.k * 8 + _ROW_OVERHEAD) <= self.broadcast_limit
            both = old.join(F.broadcast(sums) if few else sums, [*self.by, "term"], "left")
            mean, kept = "(d + old[j] * before[j])", "sizes[j] = 0 OR changed[j] = 0"
        figures = {key: {"sizes": each["sizes"], "changed": each["changed"], "before": before[key]["sizes"]}
                   for key, each in counts.items()}
        zeros = F.expr(f"array_repeat(0D, {self.k})")
        return (self._attach(both.withColumns({"s": F.coalesce("s", zeros), "old": F.coalesce("old", zeros)}), figures)
                .withColumn("c", F.expr(f"transform(s, (d, j) -> if({kept}, old[j], {mean} / sizes[j]))"))
                .select(*self.by, "term", "c", F.expr("zip_with(c, old, (a, b) -> (a - b) * (a - b))").alias("step")))

    def _figures(self, counts: dict, norms: dict) -> tuple[dict[tuple, dict], dict[tuple, list[float]]]:
        """What the next pass needs to know of each slot, and the pass's squared error of every run.

        The members' squared distance to the centroid before the update is that
        to their mean plus the step between the two, once per member.
        """
        figures, wssse = {}, {}
        for key, each in norms.items():
            sizes, cn, step = counts[key]["sizes"], each["cn"], each["step"]
            shift = [s ** 0.5 for s in step]
            figures[key] = {"cn": cn, "sizes": sizes, "shift": shift, "others": _farthest_other(shift, self.runs)}
            wssse[key] = [max(0.0, self.groups[key]["total"] - sum(sizes[j] * (cn[j] - step[j]) for j in run))
                          for run in self.runs]
        return figures, wssse

    def final_assignment(self, prev: DataFrame, C: DataFrame, rows: int, figures) -> DataFrame:
        """(by..., doc, cluster_id, sq_dist, moved) of a single run, all distances computed."""
        a = (self._attach(prev, figures).join(self._dots(C, rows), self.keys, "left").withColumn("_k", self.k_col)
             .select(*self.keys, "cl", self._by_distance(0)[0].alias("near")))
        return a.select(*self.keys, F.col("near.cid").alias("cluster_id"), F.col("near.sq").alias("sq_dist"),
                        (F.col("cl")[0] != F.col("near.cid")).alias("moved"))

    # -------------------------------------------------------------------- state
    def _pass_dir(self, kind: str, p: int) -> str | None:
        """Where a resumable run keeps a pass; others keep it in a table of their own."""
        return f"{self.state_dir}/{kind}/pass={p:04d}" if self.resumable else None

    def _saved_passes(self) -> bool:
        """Load the log of a resumable run; True if no document moved in its last pass."""
        if not self.resumable:
            return False
        try:
            log = self.spark.read.schema(_LOG_SCHEMA + ", converged boolean").parquet(f"{self.state_dir}/progress")
            rows = log.orderBy("pass").collect()  # at most max_iter rows
        except AnalysisException:
            return False
        self._log = [tuple(row)[:-1] for row in rows]
        return bool(rows) and rows[-1]["converged"]

    def _mark(self, rows: list[tuple], converged: bool) -> None:
        """Log a completed pass, after its centroids are written."""
        self._log += rows
        if self.resumable:
            (self.spark.createDataFrame([(*row, converged) for row in rows], _LOG_SCHEMA + ", converged boolean")
             .write.mode("append").parquet(f"{self.state_dir}/progress"))

    # ---------------------------------------------------------------------- run
    def run(self, pass_budget: int | None = None) -> LloydResult:
        """Iterate until no document moves or ``max_iter`` passes, then assign once more."""
        try:
            return self._run(pass_budget)
        finally:
            self.close()

    def _run(self, pass_budget: int | None) -> LloydResult:
        if self.X is None:
            self.prepare()
        converged = self._saved_passes()
        p = self._log[-1][0] if self._log else 0
        if p:
            C = self.spark.read.parquet(self._pass_dir("centroids", p))
            cn, rows = centroid_norms(C, self.k)
            figures = {(): {"cn": cn, "sizes": self._log[-1][3]}}
            prev = self._store(self.spark.read.parquet(self._pass_dir("assign", p)))
        else:
            C, rows, figures = self._start(self.initial_centroids())
            prev = self.D
        budget = pass_budget if pass_budget is not None else self.max_iter
        while not converged and p < self.max_iter:
            if budget <= 0:
                trace = self.spark.createDataFrame(self._log, self._log_schema()).drop("sizes")
                return LloydResult(None, None, trace, None, False, self.state_dir)
            p, budget = p + 1, budget - 1
            A, counts = self._save_assignment(self.assignment(prev, C, rows, figures), self._pass_dir("assign", p))
            moved = sum(each["any"] for each in counts.values())
            converged = moved == 0
            last = converged or p == self.max_iter
            # The last centroids are counted afresh, free of the rounding that signed differences leave.
            update = self.update(A, C, rows, counts, figures, recount=last or moved * RECOUNT_SHARE >= self.n_docs)
            path = self._pass_dir("centroids", p) or (f"{self.session_dir}/centroids" if last else None)
            C, rows, norms = self._save_centroids(update, path)
            figures, wssse = self._figures(counts, norms)
            self._mark([(*key, p, each["moved"][0], wssse[key][0], each["sizes"]) for key, each in counts.items()], converged)
            prev = A
        return self._finish(p, self.final_assignment(prev, C, rows, figures), C)

    def _finish(self, passes: int, final: DataFrame, C: DataFrame) -> LloydResult:
        """Write the final assignment to a folder of this call, so results of earlier calls stay readable."""
        sizes = [F.coalesce(F.sum((F.col("cluster_id") == j + 1).cast("long")), F.lit(0)) for j in range(self.k)]
        exprs = [F.coalesce(F.sum(F.col("moved").cast("long")), F.lit(0)).alias("moved"),
                 F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("wssse"), F.array(*sizes).alias("sizes")]
        path = f"{self.session_dir}/assignment"
        if self.by:
            saved = self._save(final, path)
            last = self._by_group(saved.groupBy(*self.by).agg(*exprs).collect())
        else:
            seen = Observation(f"final_{uuid.uuid4().hex[:8]}")
            saved = self._save(final.observe(seen, *exprs), path)
            last = {(): seen.get}
        self._log += [(*key, passes + 1, each["moved"], each["wssse"], each["sizes"]) for key, each in last.items()]
        log = self.spark.createDataFrame(self._log, self._log_schema())
        still = (log.where((F.col("moved") == 0) & (F.col("pass") <= passes)).groupBy(*self.by)
                 .agg(F.min("pass").alias("_still")))
        final_pass = log.where(F.col("pass") == passes + 1)
        empty = F.size(F.filter(F.slice("sizes", F.lit(1), self.k_col), lambda n: n == 0))
        runs = (final_pass.join(still, self.by, "left") if self.by else final_pass.join(still, how="left")).select(
            *self.by, F.coalesce(F.col("_still") + 1, F.col("pass")).alias("passes"),
            F.col("_still").isNotNull().alias("converged"), empty.alias("empty"))
        centroids = (C.select(*self.by, "term", F.posexplode("c").alias("pos", "weight")).where(F.col("weight") != 0)
                     .select(*self.by, (F.col("pos") + 1).cast("int").alias("cluster_id"), "term", "weight"))
        return LloydResult(saved.drop("moved"), centroids, log.drop("sizes"), runs, True, self.state_dir)

    def _log_schema(self) -> str:
        return ", ".join([f"`{c}` {self.X.schema[c].dataType.simpleString()}" for c in self.by] + [_LOG_SCHEMA])


class VectorKMeans(LloydKMeans):
    """The same run over compact vectors, as long as a task can hold the centroids.

    If it cannot hold those of all groups, groups are clustered in parts, one after the other.
    """

    def _parts(self) -> dict[tuple, int]:
        """The part of each group, so that a task can hold a part's centroids; groups too large for that are part 0."""
        sizes = self._terms.groupBy(*self.by).count()
        if sizes.count() * self.k > MOST_CENTROIDS:
            return {}
        most, part, held, parts = self.broadcast_limit // (8 * self.k), 1, 0, {}
        for *key, size in sizes.collect():
            if size > most:
                parts[tuple(key)] = 0
                continue
            if held + size > most:
                part, held = part + 1, 0
            parts[tuple(key)], held = part, held + size
        return parts

    def _run_parts(self, parts: dict[tuple, int]) -> LloydResult:
        """Cluster the groups part by part; each part reads only its own documents."""
        kinds = ", ".join(f"`{c}` {self._terms.schema[c].dataType.simpleString()}" for c in self.by)
        numbers = F.broadcast(self.spark.createDataFrame([(*key, part) for key, part in parts.items()], f"{kinds}, _part int"))
        numbers_of = sorted(set(parts.values()))

        def dealt(df: DataFrame) -> DataFrame:
            # Groups without terms go with any part.
            rows = df.join(numbers, self.by, "left").withColumn("_part", F.coalesce("_part", F.lit(numbers_of[-1])))
            return self._store(rows.select(*df.columns, "_part"), bucketed=False, parts="_part")

        x = self._features
        tables = [dealt(df) for df in (self._documents, self._seeds, *((x.tokens, x.factors) if isinstance(x, TermWeights) else (x,)))]
        results = []
        for part in numbers_of:
            documents, seeds, *own = [table.where(F.col("_part") == part).drop("_part") for table in tables]
            features = TermWeights(*own, x.shares) if isinstance(x, TermWeights) else own[0]
            results.append(VectorKMeans(features, documents, seeds, self.k, self.max_iter, self.by, self.doc, self.k_col,
                                        buckets=self.nb, broadcast_limit=self.broadcast_limit).run())
        assignments, centroids, trace, runs = (reduce(DataFrame.unionByName, [getattr(result, name) for result in results])
                                               for name in ("assignments", "centroids", "trace", "runs"))
        return LloydResult(assignments, centroids, trace, runs, True, self.state_dir)

    def _run(self, pass_budget: int | None) -> LloydResult:
        vectors = None if self.resumable or pass_budget is not None else self.vectors()
        if vectors is None:
            parts = self._parts() if self.by and self._initial is None else {}
            return self._run_parts(parts) if len(set(parts.values())) > 1 else super()._run(pass_budget)
        self.X = vectors.vectors
        now = vectors.at_documents(self._first_slots()) if self._initial is None else vectors.at_weights(self._initial)
        before, p, moving = None, 0, True
        while moving and p < self.max_iter:
            p += 1
            means, sizes, moved, error = vectors.step(now, before, [0])
            self._log += [(*key, p, int(moved[0, g]), float(error[0, g]), sizes[:, g].tolist())
                          for g, key in enumerate(vectors.groups)]
            before, now, moving = now, means, moved.any()
        final = vectors.labels(now, before).select(*self.keys, F.col("cl")[0].alias("cluster_id"), F.col("sq")[0].alias("sq_dist"),
                                                   F.expr("cl != was").alias("moved"))
        return self._finish(p, final, self._save(vectors.table(now), f"{self.session_dir}/centroids"))


def lloyd_kmeans(features: DataFrame | TermWeights, documents: DataFrame, seeds: DataFrame | None, k: int, max_iter: int,
                 by: Sequence[str] = (), doc: str = "review_id", k_col: Column | None = None,
                 state_dir: str | None = None, pass_budget: int | None = None,
                 initial: DataFrame | None = None, buckets: int | None = None) -> LloydResult:
    """Run seeded Lloyd K-Means; see :class:`LloydKMeans`."""
    return VectorKMeans(features, documents, seeds, k, max_iter, by=by, doc=doc, k_col=k_col,
                        state_dir=state_dir, initial=initial, buckets=buckets).run(pass_budget)


def single_pass(features: DataFrame | TermWeights, documents: DataFrame, seeds: DataFrame, k: int,
                by: Sequence[str] = (), doc: str = "review_id") -> tuple[LloydKMeans, tuple]:
    """A prepared run with its seed centroids written; for one-pass queries."""
    eng = LloydKMeans(features, documents, seeds, k, 1, by=by, doc=doc)
    eng.prepare()
    return eng, eng._start(eng.initial_centroids())


def centroid_distances(features: DataFrame | TermWeights, documents: DataFrame, seeds: DataFrame, k: int,
                       by: Sequence[str] = (), doc: str = "review_id") -> DataFrame:
    """Distance from every document to every seed centroid."""
    eng, centroids = single_pass(features, documents, seeds, k, by, doc)
    out = eng._save(eng.distances(*centroids), f"{eng.session_dir}/distances")
    eng.close()
    return out


def assign_clusters(features: DataFrame | TermWeights, documents: DataFrame, seeds: DataFrame, k: int,
                    by: Sequence[str] = (), doc: str = "review_id") -> DataFrame:
    """One nearest-centroid pass against the seed centroids."""
    eng, centroids = single_pass(features, documents, seeds, k, by, doc)
    out = eng._save(eng.final_assignment(eng.D, *centroids).drop("moved"), f"{eng.session_dir}/assignment")
    eng.close()
    return out


def update_centroids(features: DataFrame | TermWeights, documents: DataFrame, seeds: DataFrame, k: int,
                     by: Sequence[str] = (), doc: str = "review_id") -> DataFrame:
    """Centroids after one pass: (by..., cluster_id, term, weight), non-zero weights."""
    eng, (C, rows, figures) = single_pass(features, documents, seeds, k, by, doc)
    A, counts = eng._save_assignment(eng.assignment(eng.D, C, rows, figures))
    C1 = eng._save(eng.update(A, C, rows, counts, figures, recount=True), f"{eng.session_dir}/centroids")
    eng.close()
    return (C1.select(*by, "term", F.posexplode("c").alias("pos", "weight")).where(F.col("weight") != 0)
            .select(*by, (F.col("pos") + 1).cast("int").alias("cluster_id"), "term", "weight"))


# ------------------------------------------------------- fixed (fitted) centres
def centroid_table(centroid_rows: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., term, c)`` from ``(by..., cluster_id, term, weight)`` rows."""
    weights = _array(f"coalesce(sum(if(cluster_id = {j}, weight, 0D)), 0D)" for j in range(1, k + 1))
    return centroid_rows.groupBy(*by, "term").agg(F.expr(weights).alias("c"))


class FixedCentres:
    """Distances and nearest-centre labels against given centres.

    ``features``: (by..., doc, term, weight); ``documents``: (by..., doc);
    ``centres``: (by..., cluster_id, term, weight) with cluster ids 1..k.
    """

    def __init__(self, features: DataFrame | TermWeights, documents: DataFrame, centres: DataFrame, k: int,
                 by: Sequence[str] = (), doc: str = "review_id"):
        self.eng = LloydKMeans(features, documents, None, k, 1, by=by, doc=doc, initial=centres)
        self.vectors = self.eng.vectors()
        if self.vectors is not None:
            self.centres = self.vectors.at_weights(centres)
        else:
            self.eng.prepare()
            self.centres = self.eng._start(self.eng.initial_centroids())

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        out = self.eng._save(df, f"{self.eng.session_dir}/{name}")
        self.eng.close()
        return out

    def _squared(self) -> DataFrame:
        """(by..., doc, xn, sq) where sq is the array of squared distances to all centres."""
        if self.vectors is not None:
            return self.vectors.distances(self.centres)
        return self.eng._sq_columns(*self.centres).drop("_k")

    def nearest(self) -> DataFrame:
        """(by..., doc, cluster_id, sq_dist): nearest centre, ties to the lower id."""
        if self.vectors is not None:
            found = self.vectors.labels(self.centres).select(*self.eng.keys, F.col("cl")[0].alias("cluster_id"),
                                                             F.col("sq")[0].alias("sq_dist"))
        else:
            found = self.eng.final_assignment(self.eng.D, *self.centres).drop("moved")
        return self._keep(found, "nearest")

    def squared_distances(self, labels: DataFrame) -> DataFrame:
        """``labels`` (by..., doc, ...) with ``sq``, the squared distances to all centres, and ``xn``, |x|^2."""
        return self._keep(self._squared().join(labels, self.eng.keys), "squared-distances")

    def distance_to(self, labels: DataFrame, label_col: str = "cluster_id") -> DataFrame:
        """(by..., doc, cluster_id, sq_dist) for the given label of each document."""
        label = F.col("_label").cast("int")
        j = self._squared().join(labels.select(*self.eng.keys, F.col(label_col).alias("_label")), self.eng.keys)
        return self._keep(j.select(*self.eng.keys, label.alias("cluster_id"), F.element_at("sq", label).alias("sq_dist")),
                          "labelled")

    def all_distances(self) -> DataFrame:
        """(by..., doc, cluster_id, sq_dist, dist) for every document and centre."""
        each = self._squared().select(*self.eng.keys, F.posexplode("sq").alias("pos", "sq_dist"))
        return self._keep(each.select(*self.eng.keys, (F.col("pos") + 1).cast("int").alias("cluster_id"), "sq_dist",
                                      F.sqrt("sq_dist").alias("dist")), "distances")


def label_nearest(features: DataFrame | TermWeights, documents: DataFrame, C: DataFrame, cn: Sequence[float], k: int,
                  doc: str = "review_id", broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                  c_rows: int | None = None) -> DataFrame:
    """(doc, cluster_id, sq_dist) against a fixed centroid table ``C(term, c)``.

    A lazy one-pass labeller for small inputs such as streaming micro-batches:
    no tables are written.  ``cn`` holds |c_j|^2.  ``C`` is broadcast when its
    row count times its row width is under ``broadcast_limit``.
    """
    side = C
    if c_rows is not None and c_rows * (k * 8 + _ROW_OVERHEAD) <= broadcast_limit:
        side = F.broadcast(C)
    x = features.select(doc, "term", F.col("weight").cast("double").alias("w"))
    sums = x.join(side, "term", "left").groupBy(doc).agg(
        F.sum(F.col("w") * F.col("w")).alias("xn"),
        *[F.sum(F.col("w") * F.col("c")[i]).alias(f"d{i}") for i in range(k)])
    base = documents.select(doc).join(sums, doc, "left")
    sq = [F.greatest(F.lit(0.0), F.coalesce(F.col("xn"), F.lit(0.0)) + F.lit(float(cn[i]))
                     - 2 * F.coalesce(F.col(f"d{i}"), F.lit(0.0))) for i in range(k)]
    best = F.array_min(F.array(*[F.struct(sq[i].alias("sq"), F.lit(i + 1).alias("cid")) for i in range(k)]))
    return base.select(doc, best["cid"].cast("int").alias("cluster_id"), best["sq"].alias("sq_dist"))


def centroid_norms(C: DataFrame, k: int) -> tuple[list[float], int]:
    """(|c_j|^2 for each slot, row count) of a centroid table ``C(term, c)``."""
    row = C.agg(F.count(F.lit(1)).alias("rows"),
                *[F.sum(F.col("c")[j] * F.col("c")[j]).alias(f"n{j}") for j in range(k)]).first()
    return [float(row[f"n{j}"] or 0.0) for j in range(k)], int(row["rows"] or 0)


class SweepKMeans(LloydKMeans):
    """Seeded K-Means for several runs at once over one shared feature table.

    Each document meets each of its terms once per pass for all runs together.
    A run leaves the loop when no document moves in it any more, or after its own
    ``max_iter`` passes.  ``seeds``: (run, cluster_id, doc) with run indexing ``ks``.
    """

    def __init__(self, features: DataFrame | TermWeights, documents: DataFrame, seeds: DataFrame, ks: Sequence[int],
                 max_iter: int | Sequence[int], **options):
        self.limits = [max_iter] * len(ks) if isinstance(max_iter, int) else list(max_iter)
        for k, limit in zip(ks, self.limits, strict=True):
            check_arguments(k, limit)
        super().__init__(features, documents, seeds, ks, max(self.limits), **options)

    def _passes(self) -> tuple[DataFrame, tuple, dict, dict[int, tuple]]:
        """The last (doc, cl, up), the centroids with their figures, all counts, and what settled runs came to."""
        self.prepare()
        C, rows, figures = self._start(self.initial_centroids())
        prev, live, p, settled = self.D, list(range(len(self.ks))), 0, {}
        while live:
            p += 1
            prev, counts = self._save_assignment(self.assignment(prev, C, rows, figures, live))
            recount = counts[()]["any"] * RECOUNT_SHARE >= self.n_docs
            C, rows, norms = self._save_centroids(self.update(prev, C, rows, counts, figures, recount, live), None)
            figures, wssse = self._figures(counts, norms)
            settled |= {r: (wssse[()][r], p + 1, [counts[()]["sizes"][j] for j in self.runs[r]].count(0))
                        for r in live if counts[()]["moved"][r] == 0}
            live = [r for r in live if r not in settled and p < self.limits[r]]
        return prev, (C, rows, figures), counts, settled

    def _vector_passes(self, vectors: DocumentVectors) -> tuple[Centroids, dict[int, tuple]]:
        """The last centroids of every run, and what settled runs came to."""
        now, before, live, p, settled = vectors.at_documents(self._first_slots()), None, list(range(len(self.ks))), 0, {}
        last = None
        while live:
            p += 1
            means, sizes, _, error = vectors.step(now, None, live)
            # Documents moved where a cluster changed its size; elsewhere they have to be counted.
            still = [r for r in live if last is not None and (sizes[list(self.runs[r])] == last[list(self.runs[r])]).all()]
            moved = dict(zip(still, vectors.step(now, before, still)[2][:, 0])) if still else {}
            before, now, last = now, means, sizes
            settled |= {r: (float(error[i, 0]), p + 1, int((sizes[list(self.runs[r]), 0] == 0).sum()))
                        for i, r in enumerate(live) if moved.get(r) == 0}
            live = [r for r in live if r not in settled and p < self.limits[r]]
        return now, settled

    @staticmethod
    def _labelled(vectors: DocumentVectors, centroids: Centroids) -> DataFrame:
        """(doc, cl, up) of every run."""
        return vectors.labels(centroids).select(*vectors.keys, "cl", F.transform("sq", F.sqrt).alias("up"))

    def _iterate(self) -> tuple[DataFrame, dict[int, tuple]]:
        """The final (doc, cl, up) of every run, and what settled runs came to."""
        vectors = self.vectors()
        if vectors is not None:
            centroids, settled = self._vector_passes(vectors)
            return self._labelled(vectors, centroids), settled
        last, (C, rows, figures), _, settled = self._passes()
        moving = [r for r in range(len(self.ks)) if r not in settled]
        if moving:
            last = self.assignment(last, C, rows, {(): {"cn": figures[()]["cn"]}}, moving)
        return last, settled

    def run_sweep(self) -> DataFrame:
        """(k, wssse, passes, empty) for every k."""
        try:
            last, found = self._iterate()
            live = [r for r in range(len(self.ks)) if r not in found]
            if live:
                sums = last.agg(*[F.sum(F.col("up")[r] * F.col("up")[r]).alias(f"w{r}") for r in live],
                                *[F.count_distinct(F.col("cl")[r]).alias(f"n{r}") for r in live]).first()
                found |= {r: (sums[f"w{r}"], self.limits[r] + 1, self.ks[r] - sums[f"n{r}"]) for r in live}
            return self.spark.createDataFrame([(k, *found[r]) for r, k in enumerate(self.ks)],
                                              "k int, wssse double, passes int, empty int")
        finally:
            self.close()

    def run_labels(self) -> DataFrame:
        """(doc, labels): each document's final cluster in every run."""
        try:
            return self._save(self._iterate()[0].select(self.doc, F.col("cl").alias("labels")), f"{self.session_dir}/labels")
        finally:
            self.close()

    def run_all(self) -> tuple[DataFrame, DataFrame]:
        """The (run, doc, cluster_id, sq_dist) and the (run, cluster_id, term, weight) that each run alone would end with."""
        try:
            vectors = self.vectors()
            if vectors is not None:
                centroids, _ = self._vector_passes(vectors)
                C = self._save(vectors.table(centroids), f"{self.session_dir}/centroids")
                final = self._labelled(vectors, centroids)
            else:
                last, (C, rows, figures), counts, _ = self._passes()
                # Counted afresh, the last centroids are free of the rounding that signed differences leave.
                C, rows, norms = self._save_centroids(self.update(last, C, rows, counts, figures, recount=True),
                                                      f"{self.session_dir}/centroids")
                final = self.assignment(last, C, rows, {(): {"cn": norms[()]["cn"]}}).select(self.doc, "cl", "up")
            final = self._save(final, f"{self.session_dir}/assignments")
            labels = F.arrays_zip(F.col("cl").alias("cluster_id"), F.transform("up", lambda d: d * d).alias("sq_dist"))
            slots = self.spark.createDataFrame([(j, r, i) for r, run in enumerate(self.runs) for i, j in enumerate(run, 1)],
                                               "slot int, run int, cluster_id int")
            weights = C.select("term", F.posexplode("c").alias("slot", "weight")).where("weight != 0")
            return (final.select(self.doc, F.posexplode(labels).alias("run", "_one")).select("run", self.doc, "_one.*"),
                    weights.join(F.broadcast(slots), "slot").select("run", "cluster_id", "term", "weight"))
        finally:
            self.close()
