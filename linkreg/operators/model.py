"""Per-product linear models with a squared link penalty, trained by full-batch descent.

For training nodes ``V`` and the bag ``E`` of links with both ends in ``V``::

    J(beta) = sum_i (y_i - beta_i . x_i)^2 + mu sum_i |beta_i|^2 + lam sum_(i,j) in E |beta_i - beta_j|^2

The gradient's link term has two forms. ``outgoing`` uses ``4 lam sum_(i,j) (beta_i - beta_j)``
over out-links only, which equals the true gradient when every link is returned;
``exact`` is ``2 lam`` times the out-link sum plus the in-link sum.

Training keeps the nodes ``(task, id, features, label)`` and their coefficients in the same buckets, and the
links beside the nodes whose coefficients they pass on. A round is one join of links and coefficients, one
aggregation by the receiving node, the only exchange, and one join back. The new coefficients are written, so
lineage never grows and a lost executor costs at most one round. ``task`` lets many independent fits (the folds of a
cross-validation, the points of a grid) share every round.
"""

from __future__ import annotations

import gc
import math
import time
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkreg import DIM
from linkreg.functions import vectors as vx
from linkreg.operators.graph import restrict_edges
from linkreg.session import materialize, new_work_dir, remove_own_folder

MODES = ("outgoing", "exact")
HISTORY = "task int, iteration int, elapsed_s double, max_sq_grad_norm double, objective double"


@dataclass(frozen=True)
class TrainParams:
    mu: float = 0.0
    lam: float = 0.0
    gain: float = 0.001
    power: float = 0.2
    epsilon: float = 1e-99
    max_iter: int = 20
    mode: str = "outgoing"

    def check(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")
        if self.max_iter < 0:
            raise ValueError("max_iter must be >= 0")

    @staticmethod
    def from_run(row) -> "TrainParams":
        return TrainParams(
            mu=float(row["mu"]),
            lam=float(row["lam"]),
            gain=float(row["gain"]),
            power=float(row["power"]),
            epsilon=float(row["epsilon"]),
            max_iter=int(row["max_iter"]),
            mode=str(row["mode"]),
        )


# ---------------------------------------------------------------- single-model operators


def predict(nodes: DataFrame, model: DataFrame, dim: int = DIM) -> DataFrame:
    """``id, label, prediction, residual`` for nodes that have a model row."""
    pred = vx.dot("beta", "features", dim)
    return nodes.join(model.select("id", "beta"), "id").select(
        "id", "label", pred.alias("prediction"), (F.col("label") - pred).alias("residual")
    )


def training_nodes(nodes: DataFrame, held_out_fold: int | None) -> DataFrame:
    return nodes if held_out_fold is None else nodes.where(F.col("fold") != F.lit(held_out_fold))


def objective(nodes: DataFrame, edges: DataFrame, model: DataFrame, mu: float, lam: float, dim: int = DIM) -> DataFrame:
    """One row: loss, ridge, network and their sum, over nodes with a model row.

    The link term takes direct differences at both ends of each edge.
    """
    v = nodes.join(model.select("id", "beta"), "id")
    r = F.col("label") - vx.dot("beta", "features", dim)
    node_parts = v.select((r * r).alias("loss"), vx.sq_norm("beta", dim).alias("sq"), F.lit(0.0).alias("net"))
    ends = v.select("id", "beta")
    link_parts = (
        edges.join(ends.select(F.col("id").alias("src"), F.col("beta").alias("bs")), "src")
        .join(ends.select(F.col("id").alias("dst"), F.col("beta").alias("bd")), "dst")
        .select(F.lit(0.0).alias("loss"), F.lit(0.0).alias("sq"), vx.sq_norm(vx.sub("bs", "bd", dim), dim).alias("net"))
    )
    totals = node_parts.unionByName(link_parts).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("loss", "sq", "net")]
    )
    return totals.select(
        "loss",
        (F.lit(mu) * F.col("sq")).alias("ridge"),
        (F.lit(lam) * F.col("net")).alias("network"),
        (F.col("loss") + F.lit(mu) * F.col("sq") + F.lit(lam) * F.col("net")).alias("objective"),
    )


def objective_by_iteration(nodes: DataFrame, edges: DataFrame, models: DataFrame, mu: float, lam: float, dim: int = DIM) -> DataFrame:
    """``objective`` for several saved models at once; ``models`` has ``iteration, id, beta``."""
    v = nodes.join(models.select("iteration", "id", "beta"), "id")
    r = F.col("label") - vx.dot("beta", "features", dim)
    node_parts = v.select("iteration", (r * r).alias("loss"), vx.sq_norm("beta", dim).alias("sq"), F.lit(0.0).alias("net"))
    ends = v.select("iteration", "id", "beta")
    link_parts = (
        restrict_edges(edges, nodes)
        .join(ends.select("iteration", F.col("id").alias("src"), F.col("beta").alias("bs")), "src")
        .join(ends.select("iteration", F.col("id").alias("dst"), F.col("beta").alias("bd")), ["iteration", "dst"])
        .select("iteration", F.lit(0.0).alias("loss"), F.lit(0.0).alias("sq"), vx.sq_norm(vx.sub("bs", "bd", dim), dim).alias("net"))
    )
    totals = node_parts.unionByName(link_parts).groupBy("iteration").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("loss", "sq", "net")]
    )
    return totals.select(
        F.col("iteration").cast("int"),
        "loss",
        (F.lit(mu) * F.col("sq")).alias("ridge"),
        (F.lit(lam) * F.col("net")).alias("network"),
        (F.col("loss") + F.lit(mu) * F.col("sq") + F.lit(lam) * F.col("net")).alias("objective"),
    )


@lru_cache(maxsize=None)
def _neighbor_aggs(with_in: bool, dim: int) -> tuple:
    """Aggregate expressions of ``neighbor_terms``, built once: Column trees cost py4j calls."""
    out_b = [F.when(F.col("is_out"), x) for x in vx.slots("b", dim)]
    aggs = [
        F.count(F.when(F.col("is_out"), 1)).alias("n_out"),
        F.array(*[F.sum(x) for x in out_b]).alias("s_out"),
        F.sum(F.when(F.col("is_out"), vx.sq_norm("b", dim))).alias("q_out"),
    ]
    if with_in:
        in_b = [F.when(~F.col("is_out"), x) for x in vx.slots("b", dim)]
        aggs += [
            F.count(F.when(~F.col("is_out"), 1)).alias("n_in"),
            F.array(*[F.sum(x) for x in in_b]).alias("s_in"),
        ]
    return tuple(aggs)


def neighbor_terms(state: DataFrame, edges: DataFrame, with_in: bool, dim: int = DIM) -> DataFrame:
    """Per ``(task, id)``: out-link count, sum and summed square norm of the neighbours'
    betas and, with ``with_in``, the same over in-links.

    ``state`` has ``task, id, beta``; ``edges`` has ``task, src, dst`` (both ends in state).
    """
    other = state.select("task", F.col("id").alias("other"), F.col("beta").alias("b"))
    rows = edges.select("task", F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(True).alias("is_out"))
    if with_in:
        rows = rows.unionByName(
            edges.select("task", F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(False).alias("is_out"))
        )
    return rows.join(other, ["task", "other"]).groupBy("task", "id").agg(*_neighbor_aggs(with_in, dim))


@lru_cache(maxsize=None)
def _gradient_steps(any_exact: bool, dim: int) -> tuple:
    """The ``(name, expression)`` steps of ``with_gradient``, built once per width and mode set."""
    n_out = F.coalesce(F.col("n_out"), F.lit(0)).cast("double")
    s_out = vx.coalesce_slots("s_out", dim)
    steps = [("lap_out", vx.sub(vx.scale("beta", n_out, dim), s_out, dim))]
    outgoing = vx.scale("lap_out", F.lit(4.0) * F.col("lam"), dim)
    if any_exact:
        n_in = F.coalesce(F.col("n_in"), F.lit(0)).cast("double")
        steps.append(("lap_in", vx.sub(vx.scale("beta", n_in, dim), vx.coalesce_slots("s_in", dim), dim)))
        exact = vx.scale(vx.add("lap_out", "lap_in", dim), F.lit(2.0) * F.col("lam"), dim)
        net = F.when(F.col("mode") == "exact", exact).otherwise(outgoing)
    else:
        net = outgoing
    sq_beta = vx.sq_norm("beta", dim)
    link_pen = n_out * sq_beta - F.lit(2.0) * vx.dot("beta", s_out, dim) + F.coalesce(F.col("q_out"), F.lit(0.0))
    steps += [
        ("r", F.col("label") - vx.dot("beta", "features", dim)),
        ("loss_grad", vx.scale("features", F.lit(-2.0) * F.col("r"), dim)),
        ("ridge_grad", vx.scale("beta", F.lit(2.0) * F.col("mu"), dim)),
        ("network_grad", net),
        ("grad", vx.add(vx.add("loss_grad", "ridge_grad", dim), "network_grad", dim)),
        ("loss_i", F.col("r") * F.col("r")),
        ("ridge_i", F.col("mu") * sq_beta),
        ("net_i", F.col("lam") * link_pen),
        ("g_sq", vx.sq_norm("grad", dim)),
    ]
    return tuple(steps)


def with_gradient(
    state: DataFrame, edges: DataFrame, params: DataFrame, any_exact: bool, dim: int = DIM, linked: bool = True
) -> DataFrame:
    """Add ``loss_grad, ridge_grad, network_grad, grad`` and per-node objective parts.

    ``params`` has one row per task with ``mu, lam`` and ``mode``. Nodes without links
    get zero link terms: the neighbour table is left-joined, not inner-joined. Without
    ``linked``, every ``lam`` is zero and the links are not read at all.
    """
    if linked:
        terms = neighbor_terms(state.select("task", "id", "beta"), edges, any_exact, dim)
        s = state.join(terms, ["task", "id"], "left")
    else:
        none = {"n": F.lit(0), "s": vx.zeros(dim), "q": F.lit(0.0)}
        s = state.select("*", *[value.alias(f"{name}_{side}") for side in ("out", "in") for name, value in none.items()])
    s = s.join(F.broadcast(params), "task")
    for name, expr in _gradient_steps(any_exact, dim):
        s = s.withColumn(name, expr)
    return s


@lru_cache(maxsize=None)
def _update_expr(dim: int) -> Column:
    """``beta - gain / t^power * grad`` for the round number in column ``t``."""
    alpha = F.col("gain") / F.pow(F.col("t").cast("double"), F.col("power"))
    return vx.axpy(-alpha, "grad", "beta", dim)


def _single_task(nodes: DataFrame, edges: DataFrame, model: DataFrame) -> tuple[DataFrame, DataFrame]:
    v = nodes.join(model.select("id", "beta"), "id").withColumn("task", F.lit(0))
    e = restrict_edges(edges, v).withColumn("task", F.lit(0))
    return v, e


def _params_table(spark: SparkSession, params: dict[int, TrainParams], t: int = 1, active=None) -> DataFrame:
    """One row per task with its settings, the round number ``t`` and whether it still moves.

    Round-varying values travel as data rather than literals, so every round runs the same
    generated code and compiles only once.
    """
    schema = T.StructType(
        [
            T.StructField("task", T.IntegerType()),
            T.StructField("mu", T.DoubleType()),
            T.StructField("lam", T.DoubleType()),
            T.StructField("gain", T.DoubleType()),
            T.StructField("power", T.DoubleType()),
            T.StructField("mode", T.StringType()),
            T.StructField("t", T.IntegerType()),
            T.StructField("moving", T.BooleanType()),
        ]
    )
    rows = [
        (int(k), p.mu, p.lam, p.gain, p.power, p.mode, int(t), active is None or k in active)
        for k, p in sorted(params.items())
    ]
    return spark.createDataFrame(rows, schema)


def gradient(nodes: DataFrame, edges: DataFrame, model: DataFrame, mu: float, lam: float, mode: str = "outgoing", dim: int = DIM) -> DataFrame:
    """``id, loss_grad, ridge_grad, network_grad, grad`` for every node with a model row."""
    TrainParams(mu=mu, lam=lam, mode=mode).check()
    v, e = _single_task(nodes, edges, model)
    params = _params_table(nodes.sparkSession, {0: TrainParams(mu=mu, lam=lam, mode=mode)})
    g = with_gradient(v, e, params, mode == "exact", dim)
    return g.select("id", "loss_grad", "ridge_grad", "network_grad", "grad")


def descent_step(nodes: DataFrame, edges: DataFrame, model: DataFrame, params: TrainParams, t: int, dim: int = DIM) -> DataFrame:
    """``id, beta`` after one update ``beta - gain / t^power * grad``."""
    params.check()
    if t < 1:
        raise ValueError("round t must be >= 1")
    v, e = _single_task(nodes, edges, model)
    ptab = _params_table(nodes.sparkSession, {0: params}, t)
    g = with_gradient(v, e, ptab, params.mode == "exact", dim)
    return g.select("id", _update_expr(dim).alias("beta"))


# ---------------------------------------------------------------- training loop


@dataclass
class FitResult:
    model: DataFrame  # task, id, beta
    history: DataFrame  # task, iteration, elapsed_s, max_sq_grad_norm, objective
    rounds: dict[int, int]


def check_nodes(nodes: DataFrame, dim: int = DIM) -> None:
    """Fail clearly on duplicate node keys or feature vectors of the wrong width."""
    dup = nodes.groupBy("id").count().where(F.col("count") > 1).select("id").limit(1).collect()
    if dup:
        raise ValueError(f"duplicate node key {dup[0]['id']!r}; one row per product is required")
    bad = nodes.where(~vx.is_valid("features", dim)).select("id").limit(1).collect()
    if bad:
        raise ValueError(f"node {bad[0]['id']!r} does not have {dim} non-null features")


ROUNDS_AT_ONCE = 32
POPULAR = 10_000


def _fit_unlinked(nodes: DataFrame, params: dict[int, TrainParams], dim: int, on_round=None, hook_every: int = 1) -> FitResult:
    """Train tasks whose links have no weight, from zero coefficients, many rounds in one job.

    Without links, a node's coefficients stay a multiple of its features: its label times ``s``, which depends only on the
    square norm ``q`` of the features. A job computes several rounds for each ``q``, and sums up each round over all nodes.
    The stop rules then say how many rounds count. With ``on_round``, a job ends at each round that it is called for.
    """
    spark = nodes.sparkSession
    work, began = new_work_dir(spark, "fit-unlinked"), time.time()
    base = nodes.select("task", "id", "features", "label", vx.sq_norm("features", dim).alias("q"))
    base = materialize(base, f"{work}/nodes").withColumn("s", F.lit(0.0))
    history: list[tuple] = []
    rounds = {k: 0 for k in params}
    active = {k for k, p in params.items() if p.max_iter >= 1}
    settings = F.broadcast(_params_table(spark, params).drop("t", "moving", "lam", "mode"))

    def slope(s: Column) -> Column:
        return F.lit(-2.0) * (F.lit(1.0) - s * F.col("q")) + F.lit(2.0) * F.col("mu") * s

    def moved(s: Column, t: Column) -> Column:
        return s - F.col("gain") / F.pow(t.cast("double"), F.col("power")) * slope(s)

    def logged(acc: Column, t: Column) -> Column:
        s = acc["s"]
        r = F.lit(1.0) - s * F.col("q")
        entry = F.struct(
            t.alias("t"), (slope(s) * slope(s) * F.col("q")).alias("g_sq"), (r * r + F.col("mu") * s * s * F.col("q")).alias("loss")
        )
        return F.struct(moved(s, t).alias("s"), F.concat(acc["log"], F.array(entry)).alias("log"))

    def times(part: str, labels: str) -> Column:
        return F.when(F.col(labels) > 0, F.col(part) * F.col(labels)).otherwise(0.0)

    def model() -> DataFrame:
        multiple = F.when(F.col("label") == 0, 0.0).otherwise(F.col("label") * F.col("s"))
        return base.select("task", "id", vx.scale("features", multiple, dim).alias("beta"))

    square = F.col("label") * F.col("label")
    first = 1
    while active:
        last = min(first + ROUNDS_AT_ONCE - 1, max(params[k].max_iter for k in active))
        if on_round is not None:
            last = min(last, (first - 1) // hook_every * hook_every + hook_every)
        start = F.struct(F.col("s"), F.array().cast("array<struct<t:int,g_sq:double,loss:double>>").alias("log"))
        log = F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, logged)["log"]
        alike = base.where(F.col("task").isin(list(active))).groupBy("task", "q", "s").agg(F.max(square).alias("most"), F.sum(square).alias("total"))
        stats = (
            alike.join(settings, "task").select("task", "most", "total", F.explode(log).alias("e"))
            .groupBy("task", "e.t").agg(F.max(times("e.g_sq", "most")).alias("m"), F.sum(times("e.loss", "total")).alias("obj")).collect()
        )
        elapsed, seen = time.time() - began, {int(row["task"]) for row in stats}
        for row in sorted(stats, key=lambda row: (row["task"], row["t"])):
            k, t, m = int(row["task"]), int(row["t"]), row["m"]
            if k not in active or t > params[k].max_iter:
                continue
            if m is None or not math.isfinite(m):
                raise FloatingPointError(f"task {k}: gradient statistic became {m} at round {t}; lower gain")
            history.append((k, t, elapsed, float(m), float(row["obj"])))
            rounds[k] = t
            if t == params[k].max_iter or m <= params[k].epsilon:
                active.discard(k)
        active &= seen
        # Carry every node on to the last round that counts for it.
        ends = spark.createDataFrame([(k, min(r, last)) for k, r in sorted(rounds.items())], "task int, until int")
        steps = F.when(F.col("until") >= first, F.sequence(F.lit(first), F.greatest("until", F.lit(first)))).otherwise(F.array().cast("array<int>"))
        base = base.join(settings, "task").join(F.broadcast(ends), "task").withColumn("s", F.aggregate(steps, F.col("s"), moved))
        base = materialize(base.select("task", "id", "features", "label", "q", "s"), f"{work}/round{last}")
        if on_round is not None and last % hook_every == 0 and last in rounds.values():
            on_round(last, model())
        first = last + 1
    return FitResult(model=model(), history=spark.createDataFrame(history, HISTORY), rounds=rounds)


@dataclass
class _Buckets:
    """Tables of one training, each dealt out by a number into the same buckets: joins on it move neither side."""

    spark: SparkSession
    work: str

    def __post_init__(self) -> None:
        self.count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.prefix = "linkreg_" + self.work.rsplit("-", 1)[-1]

    def save(self, df: DataFrame, name: str, key: str, deal: bool = True) -> DataFrame:
        """Write ``df``; without ``deal``, its rows already lie in partitions by ``key``."""
        dealt = df.repartition(self.count, key) if deal else df
        table = f"{self.prefix}_{name}"
        dealt.write.bucketBy(self.count, key).option("path", f"{self.work}/{name}").saveAsTable(table)
        return self.spark.table(table)

    def drop(self, name: str) -> None:
        self.spark.sql(f"drop table {self.prefix}_{name}")
        remove_own_folder(self.spark, f"{self.work}/{name}")


class _Links:
    """The links of a training as ``node, other``: in each round, ``node`` needs the coefficients of ``other``.

    They lie in the buckets of ``other``, so that only coefficients move in a round. Links to the few nodes with
    more than a bucket's share of them lie anywhere and get the coefficients by broadcast.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, params: dict[int, TrainParams], buckets: _Buckets):
        src, dst = (nodes.select("task", F.col("id").alias(end), F.col("node").alias(name)) for end, name in (("src", "node"), ("dst", "other")))
        numbered = edges.join(src, ["task", "src"]).join(dst, ["task", "dst"]).select("task", "node", "other")
        self.edges = materialize(numbered, f"{buckets.work}/edges")
        back = self.edges.where(F.col("task").isin([k for k, p in params.items() if p.mode == "exact"]))
        needs = self.edges.select("node", "other").union(back.select("other", "node"))
        most = max(POPULAR, needs.count() // buckets.count)
        self.popular = [row["other"] for row in needs.groupBy("other").count().where(F.col("count") > most).collect()]
        self.hot = needs.where(F.col("other").isin(self.popular))
        self.needs = buckets.save(needs.where(~F.col("other").isin(self.popular)), "links", "other")

    def with_degrees(self, nodes: DataFrame) -> DataFrame:
        """Add ``n_out``, the out-links of each node, and ``n_ends``, its out- and in-links."""
        ends = self.edges.select("node", F.lit(1).alias("out")).union(self.edges.select("other", F.lit(0)))
        degrees = ends.groupBy("node").agg(F.sum("out").alias("n_out"), F.count("*").alias("n_ends"))
        return nodes.join(degrees, "node", "left").fillna(0, ["n_out", "n_ends"])

    def sums(self, betas: DataFrame, dim: int) -> DataFrame:
        """``node, s``: the sum of the coefficients that each node needs."""
        betas = betas.select(F.col("node").alias("other"), F.col("beta").alias("b"))
        sent = self.needs.join(betas, "other").select("node", "b")
        if self.popular:
            few = F.broadcast(betas.where(F.col("other").isin(self.popular)))
            sent = sent.union(self.hot.join(few, "other").select("node", "b"))
        return sent.groupBy("node").agg(_sum_of_betas(dim))


@lru_cache(maxsize=None)
def _sum_of_betas(dim: int) -> Column:
    return vx.sum_agg("b", dim).alias("s")


@lru_cache(maxsize=None)
def _round_steps(dim: int) -> tuple:
    """The ``(name, expression)`` steps from a node and the sum ``s`` of its neighbours' coefficients to its new ones.

    Array functions keep the code of a round short: Java only interprets very long methods, which is many times slower.
    ``part`` is the node's share of the objective. A link's square distance is written out, and each end counts its own square.
    """
    exact = F.col("mode") == "exact"
    count = F.when(exact, F.col("n_ends")).otherwise(F.col("n_out")).cast("double")
    apart = F.col("n_ends") * F.col("sq") - F.when(exact, 1.0).otherwise(2.0) * vx.loop_dot("beta", "s")
    own = F.zip_with("features", "beta", lambda x, b: F.lit(-2.0) * F.col("r") * x + F.col("own") * b)
    return (
        ("s", F.coalesce("s", vx.zeros(dim))),
        ("r", F.col("label") - vx.loop_dot("beta", "features")),
        ("weight", F.when(exact, 2.0).otherwise(4.0) * F.col("lam")),
        ("own", F.lit(2.0) * F.col("mu") + F.col("weight") * count),
        ("grad", F.zip_with(own, "s", lambda g, b: g - F.col("weight") * b)),
        ("g_sq", vx.loop_sq_norm("grad")),
        ("sq", vx.loop_sq_norm("beta")),
        ("part", F.col("r") * F.col("r") + F.col("mu") * F.col("sq") + F.col("lam") * apart),
        ("step", F.when(F.col("moving"), F.col("gain") / F.pow(F.col("t").cast("double"), F.col("power"))).otherwise(0.0)),
        ("beta", F.zip_with("beta", "grad", lambda b, g: b - F.col("step") * g)),
    )


def fit_tasks(
    nodes: DataFrame,
    edges: DataFrame,
    params: dict[int, TrainParams],
    start: DataFrame | None = None,
    first_round: int = 1,
    on_round=None,
    hook_every: int = 1,
    dim: int = DIM,
) -> FitResult:
    """Train every task's model by full-batch gradient descent, all tasks in the same rounds.

    ``nodes``: ``task, id, features, label``; ``edges``: ``task, src, dst`` with both ends
    among the task's nodes. ``start`` (``task, id, beta``) overrides the zero start and
    ``first_round`` the round counter of the first update (for resuming); the round cap
    ``max_iter`` counts from round 1 either way. ``on_round`` is called as
    ``on_round(t, state)`` after each round whose number ``hook_every`` divides.

    Nodes and links stay in their buckets; a round moves one vector per link. It writes the new coefficients to
    the shared work folder, which cuts lineage, so that a lost executor costs at most one round.

    Tasks without link weight that start from zero need no exchange and run many rounds in one job.

    Each task stops after the round where its round cap is reached or its largest squared
    gradient norm is at most its epsilon; that round's update still applies.
    """
    spark = nodes.sparkSession
    for p in params.values():
        p.check()
    alone = {k: p for k, p in params.items() if p.lam == 0}
    if start is None and first_round == 1 and (on_round is None or len(alone) == len(params)):
        if alone:
            result = _fit_unlinked(nodes.where(F.col("task").isin(list(alone))), alone, dim, on_round, hook_every)
            if len(alone) == len(params):
                return result
            others = {k: p for k, p in params.items() if k not in alone}
            linked_result = fit_tasks(nodes.where(F.col("task").isin(list(others))), edges, others, dim=dim)
            return FitResult(
                result.model.unionByName(linked_result.model), result.history.unionByName(linked_result.history), result.rounds | linked_result.rounds
            )
    buckets = _Buckets(spark, new_work_dir(spark, "fit"))
    linked = [k for k, p in params.items() if p.lam != 0]
    # A node's number stands for its task and id in all rounds. Writing the table fixes it.
    numbered = nodes.select("task", "id", "features", "label", F.monotonically_increasing_id().alias("node"))
    base = materialize(numbered, f"{buckets.work}/numbered")
    links = _Links(edges.where(F.col("task").isin(linked)), base, params, buckets) if linked else None
    if start is None:
        first = base.select("node", vx.zeros(dim).alias("beta"))
    else:
        first = base.join(start.select("task", "id", "beta"), ["task", "id"], "left").select("node", F.coalesce("beta", vx.zeros(dim)).alias("beta"))
    betas, written = buckets.save(first, "start", "node"), "start"
    base = links.with_degrees(base) if links else base.withColumns({"n_out": F.lit(0), "n_ends": F.lit(0)})
    base = buckets.save(base, "nodes", "node")
    history: list[tuple] = []
    rounds = {k: 0 for k in params}
    caps = {k: p.max_iter for k, p in params.items()}
    active = {k for k, p in params.items() if p.max_iter >= first_round}
    began = time.time()
    t = first_round - 1
    while active:
        t += 1
        s = base.join(betas.select("node", "beta"), "node")
        s = s.join(links.sums(betas, dim), "node", "left") if links else s.withColumn("s", vx.zeros(dim))
        s = s.join(F.broadcast(_params_table(spark, params, t, active)), "task")
        for name, expr in _round_steps(dim):
            s = s.withColumn(name, expr)
        moved = s.select("node", "beta", F.when(F.col("moving"), F.col("task")).alias("task"), "g_sq", "part")
        betas = buckets.save(moved, f"round{t}", "node", deal=False)
        buckets.drop(written)
        written = f"round{t}"
        stats = betas.where("task is not null").groupBy("task").agg(F.max("g_sq").alias("m"), F.sum("part").alias("obj")).collect()
        elapsed = time.time() - began
        for row in stats:
            k, m, obj = int(row["task"]), row["m"], row["obj"]
            if m is None or not math.isfinite(m):
                raise FloatingPointError(f"task {k}: gradient statistic became {m} at round {t}; lower gain")
            history.append((k, t, elapsed, float(m), float(obj)))
            rounds[k] += 1
            if t >= caps[k] or m <= params[k].epsilon:
                active.discard(k)
        active &= {int(r["task"]) for r in stats}
        if on_round is not None and t % hook_every == 0:
            on_round(t, base.select("node", "task", "id").join(betas.select("node", "beta"), "node"))
        # Spark deletes a round's shuffle files once its plans are collected, so that disks never hold many rounds.
        gc.collect()
        spark.sparkContext._jvm.System.gc()
    model = base.select("node", "task", "id").join(betas.select("node", "beta"), "node").select("task", "id", "beta")
    model = materialize(model, f"{buckets.work}/model")
    for name in [written, "nodes", *(["links"] if links else [])]:
        buckets.drop(name)
    return FitResult(model=model, history=spark.createDataFrame(history, HISTORY), rounds=rounds)


def fit_one(nodes: DataFrame, edges: DataFrame, params: TrainParams, held_out_fold: int | None, dim: int = DIM, **kw) -> FitResult:
    """Train on the nodes outside ``held_out_fold`` with the links among them."""
    v = training_nodes(nodes, held_out_fold)
    check_nodes(v, dim)
    e = restrict_edges(edges, v)
    return fit_tasks(v.withColumn("task", F.lit(0)), e.withColumn("task", F.lit(0)), {0: params}, dim=dim, **kw)


def fit(nodes: DataFrame, edges: DataFrame, params: TrainParams, held_out_fold: int | None, dim: int = DIM) -> DataFrame:
    """``id, beta``: the trained model of every training node."""
    return fit_one(nodes, edges, params, held_out_fold, dim).model.select("id", "beta")


def training_history(nodes: DataFrame, edges: DataFrame, params: TrainParams, held_out_fold: int | None, dim: int = DIM) -> DataFrame:
    """Per round: iteration, elapsed seconds, convergence statistic and pre-update objective."""
    return fit_one(nodes, edges, params, held_out_fold, dim).history.select(
        "iteration", "elapsed_s", "max_sq_grad_norm", "objective"
    )
