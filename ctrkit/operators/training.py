"""Training of click models on any number of examples.

A step goes over one fold. Every task works out the gradients of its examples and sums them by weight row; Spark adds the
sums up, joins them to the table of weights and writes the next one. So a step is the same whatever the number of tasks (up to the
rounding of sums), no task or driver holds more than a batch of examples, and a lost executor costs its own tasks.

Weights are a table (`name`, `row`, `vec`, with the optimiser's `m` and `v`). `features` has a row for each feature id. Only while that
table is very small (`FitConfig.broadcast_bytes`) it goes through the driver to every task, as each step sends it anew. Beyond that a block
of examples asks for the weights of its own features in a join, each feature once, and the table is stored in buckets, so that no
step has to move it. The dense tables are as small as the network's layers and are always sent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.hashing import stand_in_weight
from ctrkit.operators import metrics
from ctrkit.operators.networks import Batch, Network, errors

FEATURES, LOSS = "features", "loss"
STATE_SCHEMA = "name string, row bigint, vec array<double>, m array<double>, v array<double>"
TRAIN_FOLDS = range(3, 11)
#: Starting weights of features lie between plus and minus a hundredth.
START_SHARE = 1 / 20
#: What a row of weights takes on its way through the driver beside its numbers.
ROW_BYTES = 64
#: Arrow batches of examples that ask for their weights together: more of them share more features, but take more memory.
BLOCK_BATCHES = 8


@dataclass(frozen=True)
class FitConfig:
    passes: int = 3
    optimizer: str = "adam"
    learning_rate: float = 0.01
    l2: float = 0.0  # times each weight, added to its gradient
    seed: int = 0
    broadcast_bytes: int = 1 << 20


def _adam(g: Column, m: Column, v: Column, step: int) -> tuple[Column, Column, Column]:
    m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
    return m / (1 - 0.9 ** step) / (F.sqrt(v / (1 - 0.999 ** step)) + 1e-7), m, v


def _rmsprop(g: Column, m: Column, v: Column, step: int) -> tuple[Column, Column, Column]:
    v = 0.9 * v + 0.1 * g * g
    return g / (F.sqrt(v) + 1e-7), m, v


def _adagrad(g: Column, m: Column, v: Column, step: int) -> tuple[Column, Column, Column]:
    v = v + g * g
    return g / (F.sqrt(v) + 1e-7), m, v


def _sgd(g: Column, m: Column, v: Column, step: int) -> tuple[Column, Column, Column]:
    return g, m, v


#: From a gradient and the optimiser's two numbers to the change (times the learning rate) and the new numbers.
OPTIMIZERS = {"adam": _adam, "rmsprop": _rmsprop, "adagrad": _adagrad, "sgd": _sgd}


def starting_weights(spark: SparkSession, network: Network, feature_space: int, seed: int = 0) -> DataFrame:
    """The weights before the first step; those of features follow from their ids and the seed."""
    tag = f"{seed}/" if seed else ""
    row = F.col("row")
    vec = F.array(stand_in_weight(tag + "linear", row) * START_SHARE,
                  *[stand_in_weight(tag + "embedding", row * network.factors + c) * START_SHARE for c in range(network.factors)])
    features = spark.range(feature_space).select(F.lit(FEATURES).alias("name"), F.col("id").alias("row")).withColumn("vec", vec)
    dense = [(name, i, [float(x) for x in line]) for name, table in {**network.dense, LOSS: np.zeros((1, 1))}.items()
             for i, line in enumerate(table)]
    zeros = F.transform("vec", lambda x: F.lit(0.0))
    return features.unionByName(spark.createDataFrame(dense, "name string, row bigint, vec array<double>")).select(
        "*", zeros.alias("m"), zeros.alias("v"))


def fits(feature_space: int, network: Network, broadcast_bytes: int) -> bool:
    """Whether the weights of all features may be sent to every task."""
    return feature_space * ((1 + network.factors) * 8 + ROW_BYTES) <= broadcast_bytes


class Weights:
    """A stored table of weights, ready to be used on examples."""

    def __init__(self, state: DataFrame, network: Network, feature_space: int, broadcast_bytes: int = FitConfig.broadcast_bytes,
                 means: Sequence[np.ndarray] = ()):
        self.state, self.network = state, network
        small = fits(feature_space, network, broadcast_bytes)
        self.features = None if small else state.where(F.col("name") == FEATURES).select("name", "row", "vec")
        read = (state if small else state.where(F.col("name") != FEATURES)).select("name", "row", "vec").toArrow()
        names, rows = np.array(read["name"].to_pylist()), read["row"].to_numpy()
        sizes = np.diff(read["vec"].combine_chunks().offsets.to_numpy())
        values = read["vec"].combine_chunks().flatten().to_numpy()
        self.tables = {}
        for name in dict.fromkeys(names):
            here = names == name
            table = values[np.repeat(here, sizes)].reshape(here.sum(), -1)
            self.tables[str(name)] = table[np.argsort(rows[here])]
        self.means = list(means)

    @property
    def loss(self) -> float:
        """The mean loss of the examples that led to these weights, before they did."""
        return float(self.tables[LOSS][0, 0])

    def apply(self, examples: DataFrame, work: Callable[[Batch, dict[str, pa.Array]], pa.RecordBatch], schema: str,
              keep: Sequence[str] = ()) -> DataFrame:
        """Run `work` on batches of `examples` (`label`, `feat_index`, `feat_value` and what is to be kept) with their weights.

        `examples` can also be what `gathered` returned for them.
        """
        shared = examples.sparkSession.sparkContext.broadcast((self.tables, self.means))

        def one(arrow: pa.RecordBatch, ids: np.ndarray | None, vectors: np.ndarray) -> pa.RecordBatch:
            tables, means = shared.value
            data = dict(zip(arrow.schema.names, arrow.columns))
            at = _matrix(data["feat_index"])
            rows = vectors[at if ids is None else np.searchsorted(ids, at)]
            return work(Batch(rows, _matrix(data["feat_value"]), data["label"].to_numpy(zero_copy_only=False).astype(float), tables, means), data)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for arrow in batches:
                if arrow.num_rows:
                    yield one(arrow, None, shared.value[0][FEATURES])

        def run_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("row")
            vectors = block["vec"].slice(1).combine_chunks()
            with pa.ipc.open_stream(block["examples"][0].as_buffer()) as stored:
                return pa.Table.from_batches([one(arrow, block["row"].to_numpy()[1:], _matrix(vectors)) for arrow in stored])

        if self.features is None:
            return examples.select("label", "feat_index", "feat_value", *keep).mapInArrow(run, schema)
        blocks = examples if "block" in examples.columns else self.gathered(examples, keep)
        return blocks.groupBy("block").applyInArrow(run_block, schema)

    def gathered(self, examples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Blocks of examples with the weights of their features: `block`, `row`, `vec` and `examples`.

        A block has a row for each of its features, and one with a negative `row` for the examples themselves, in Arrow's format.
        """
        def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = TaskContext.get().partitionId() << 33
            for block, some in enumerate(batched((b for b in batches if b.num_rows), BLOCK_BATCHES), first):
                ids = np.unique(np.concatenate([_matrix(b["feat_index"]).ravel() for b in some]))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, some[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stored:
                    for b in some:
                        stored.write_batch(b)
                yield pa.record_batch({
                    "name": pa.repeat(FEATURES, len(ids) + 1), "row": np.append(ids, -1 - block), "block": np.full(len(ids) + 1, block),
                    "examples": pa.array([None] * len(ids) + [sink.getvalue().to_pybytes()], pa.binary())})

        asked = examples.select("label", "feat_index", "feat_value", *keep).mapInArrow(
            wanted, "name string, row bigint, block bigint, examples binary")
        return asked.join(self.features.hint("merge"), ["name", "row"], "left").select("block", "row", "vec", "examples").repartition("block")

    def summed(self, examples: DataFrame, part: Callable[[Batch], np.ndarray]) -> np.ndarray:
        """The sum over all examples of what `part` returns for each batch."""
        def work(batch: Batch, _: dict) -> pa.RecordBatch:
            total = part(batch)
            return pa.record_batch({"at": pa.array(range(len(total)), pa.int32()), "total": total})

        sums = self.apply(examples, work, "at int, total double").groupBy("at").agg(F.sum("total")).collect()
        return np.array([total for _, total in sorted(sums)])

    def with_means(self, examples: DataFrame, n: int, passes: int) -> Weights:
        """These weights with the first `passes` sums that the network needs, over `n` examples."""
        self.means = []
        for part in self.network.passes[:passes]:
            self.means = [*self.means, self.summed(examples, part) / n]
        return self


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def gradient_sums(examples: DataFrame, weights: Weights) -> DataFrame:
    """`name`, `row` and `sums`: the gradient of the summed loss by each row of weights; `loss` has the sum itself."""
    network = weights.network
    width = max([1 + network.factors, *(t.shape[1] for t in network.dense.values())])
    schema = "name string, row bigint, " + ", ".join(f"g{i} double" for i in range(width))

    def work(batch: Batch, data: dict[str, pa.Array]) -> pa.RecordBatch:
        logits, back = network.forward(batch)
        by_entry, by_table = back(errors(logits, batch.labels))
        ids, at = np.unique(_matrix(data["feat_index"]).ravel(), return_inverse=True)
        by_entry = by_entry.reshape(len(at), -1)
        features = np.stack([np.bincount(at, weights=by_entry[:, c], minlength=len(ids)) for c in range(by_entry.shape[1])], axis=1)
        tables = [(FEATURES, ids, features), *((n, np.arange(len(t)), t) for n, t in by_table.items()),
                  (LOSS, np.arange(1), log_losses(logits, batch.labels).sum().reshape(1, 1))]
        sums = np.concatenate([np.pad(t, ((0, 0), (0, width - t.shape[1]))) for _, _, t in tables])
        return pa.record_batch({"name": np.repeat([n for n, _, _ in tables], [len(t) for _, _, t in tables]).tolist(),
                                "row": np.concatenate([r for _, r, _ in tables]).astype(np.int64),
                                **{f"g{i}": sums[:, i] for i in range(width)}})

    by_row = weights.apply(examples, work, schema).groupBy("name", "row").agg(*[F.sum(f"g{i}").alias(f"g{i}") for i in range(width)])
    return by_row.select("name", "row", F.array(*[f"g{i}" for i in range(width)]).alias("sums"))


def log_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    p = np.clip(errors(logits, 0.0), metrics.EPS, 1 - metrics.EPS)
    return -(labels * np.log(p) + (1 - labels) * np.log(1 - p))


def stored(state: DataFrame, path: str, small: bool) -> DataFrame:
    """Write a table of weights and return it read back. A large one is in buckets of its rows, so joins leave it where it is."""
    spark = state.sparkSession
    if small:
        state.coalesce(1).write.parquet(path)
        return spark.read.schema(STATE_SCHEMA).parquet(path)
    table = f"weights_{uuid.uuid4().hex}"
    state.write.format("parquet").bucketBy(_buckets(spark), "name", "row").option("path", path).saveAsTable(table)
    read = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name: the files are at a path of their own and stay
    return read


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def updated(state: DataFrame, sums: DataFrame, n: int, step: int, cfg: FitConfig) -> DataFrame:
    """The weights after a step over `n` examples. Rows that no example had keep to the optimiser's rule with a gradient of 0."""
    rule = OPTIMIZERS[cfg.optimizer]

    def entry(i: Column) -> Column:
        w, m, v = (F.get(F.col(c), i) for c in ("vec", "m", "v"))
        change, m, v = rule(F.coalesce(F.get(F.col("sums"), i), F.lit(0.0)) / n + cfg.l2 * w, m, v, step)
        return F.struct((w - cfg.learning_rate * change).alias("vec"), m.alias("m"), v.alias("v"))

    joined = state.join(sums, ["name", "row"], "left").withColumn(
        "_new", F.transform(F.sequence(F.lit(0), F.size("vec") - 1), entry))
    loss = F.transform(F.slice("sums", 1, 1), lambda total: total / n)
    return joined.select("name", "row", F.when(F.col("name") == LOSS, loss).otherwise(F.col("_new.vec")).alias("vec"),
                         F.col("_new.m").alias("m"), F.col("_new.v").alias("v"))


@dataclass(frozen=True)
class Step:
    step: int
    epoch: int
    fold: int
    loss: float  # of the fold, before the update
    size: int  # examples of the fold
    means: list[np.ndarray]  # what the network's passes found before the update
    path: str  # of the weights after it
    weights: Weights


def untrained(spark: SparkSession, network: Network, feature_space: int, cfg: FitConfig = FitConfig()) -> Weights:
    return Weights(starting_weights(spark, network, feature_space, cfg.seed), network, feature_space, cfg.broadcast_bytes)


def steps(examples: DataFrame, network: Network, feature_space: int, out_dir: str, cfg: FitConfig = FitConfig(),
          folds: Sequence[int] = TRAIN_FOLDS, start: Step | None = None) -> Iterator[Step]:
    """Train on `examples` (`label` 0 or 1, `feat_index`, `feat_value`, `fold`), one fold a step, `cfg.passes` times over.

    The weights after each step are a table under `out_dir`, so any of them can be restored. Folds without examples give no step. The
    caller can look at each step and stop. Training goes on from the weights of `start` where that is given.
    """
    spark = examples.sparkSession
    sizes = dict(examples.groupBy("fold").count().collect())
    small = fits(feature_space, network, cfg.broadcast_bytes)

    if start:
        state = start.weights.state
    else:
        first = starting_weights(spark, network, feature_space, cfg.seed)
        state = stored(first if small else first.repartition(_buckets(spark), "name", "row"), f"{out_dir}/step=0", small)
    weights = Weights(state, network, feature_space, cfg.broadcast_bytes)
    step = start.step if start else 0
    for epoch in range(1, cfg.passes + 1):
        for fold in folds:
            if not sizes.get(fold):
                continue
            step += 1
            batch = examples.where(F.col("fold") == fold)
            if kept := not small and bool(network.passes):
                batch = weights.gathered(batch).persist()  # each pass needs the same weights
            weights.with_means(batch, sizes[fold], len(network.passes))
            sums, means = gradient_sums(batch, weights), weights.means
            path = f"{out_dir}/step={step}"
            state = stored(updated(state, F.broadcast(sums) if small else sums.hint("merge"), sizes[fold], step, cfg), path, small)
            if kept:
                batch.unpersist()
            weights = Weights(state, network, feature_space, cfg.broadcast_bytes)
            yield Step(step, epoch, fold, weights.loss, sizes[fold], means, path, weights)


def scored(examples: DataFrame, weights: Weights, keep: Sequence[str] = ()) -> DataFrame:
    """`label`, `logit` and `score` (the probability of a click) of each example, next to the columns to keep."""
    network = weights.network
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in examples.select(*keep).schema)

    def work(batch: Batch, data: dict[str, pa.Array]) -> pa.RecordBatch:
        logits = network.forward(batch)[0]
        return pa.record_batch({"label": data["label"], "logit": logits, "score": errors(logits, 0.0), **{c: data[c] for c in keep}})

    return weights.apply(examples, work, "label int, logit double, score double" + kept, keep)


def evaluate(examples: DataFrame, weights: Weights) -> dict:
    """`n`, binned `auc` and log `loss` of a model on `examples`; null when undefined."""
    return metrics.binned_report(scored(examples, weights))
