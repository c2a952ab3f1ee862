"""The sentiment classifier on Spark: scoring, evaluation, saving and training.

Examples never leave the executors.  Scoring ships the weights to every
executor once per job (a broadcast whose size is fixed by the vocabulary, not
by the data, and is checked) and maps Arrow batches of records to scores.
Larger models stay in tables, see :mod:`sentiflow.operators.large_model`.  Training
averages parameters: several times per epoch a fixed number of shards run Adam
on their part of the batches, starting from the same broadcast weights, and the
mean of their changes becomes the new weights.  Only weights and metrics reach
the driver.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import (
    BATCH_SIZE,
    HIDDEN_UNITS,
    MODEL_BROADCAST_BYTES,
    NUM_EPOCHS,
    NUM_FILTERS,
    SHUFFLE_SEED,
)
from sentiflow.operators import cnn
from sentiflow.operators.batching import batch_order_key
from sentiflow.operators.saved_stages import TableStage
from sentiflow.session import ship_package

WEIGHTS_SCHEMA = "tensor string, row int, vals array<float>"
_CHUNK_ROWS = 512
_IDS = "_model_ids"


# --- weights as a table -----------------------------------------------------------


def weights_to_frame(spark: SparkSession, weights: dict[str, np.ndarray]) -> DataFrame:
    """A weights table ``(tensor, row, vals)`` from the arrays in ``weights``."""
    frames = []
    for name in filter(weights.__contains__, cnn.TENSORS):
        rows = cnn.tensor_rows(name, np.asarray(weights[name], dtype=np.float32))
        frames.append(
            pd.DataFrame({"tensor": name, "row": np.arange(rows.shape[0]).tolist(), "vals": rows.tolist()})
        )
    return spark.createDataFrame(pd.concat(frames, ignore_index=True), WEIGHTS_SCHEMA)


def frame_to_weights(weights: DataFrame, names: tuple[str, ...] = cnn.TENSORS) -> dict[str, np.ndarray]:
    """Arrays of the tensors ``names``; repeated (tensor, row) copies count once.

    They reach the driver as Arrow record batches, so check their size before.
    Rows that the table lacks hold NaN, so that scoring with them fails.
    """
    table = weights.where(F.col("tensor").isin(*names)).dropDuplicates(["tensor", "row"]).toArrow()
    out = {}
    for name in names:
        part = table.filter(pc.equal(table["tensor"], name))
        if part.num_rows == 0:
            raise ValueError(f"weights table has no {name} rows")
        rows = part["row"].to_numpy()
        flat = part["vals"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        width = flat.size // part.num_rows
        arr = np.full((int(rows.max()) + 1, width), np.nan, dtype=np.float32)
        arr[rows] = flat.reshape(part.num_rows, width)
        out[name] = arr[0] if name in cnn.VECTOR_TENSORS else arr
    return out


def model_bytes(weights: dict[str, np.ndarray]) -> int:
    return sum(np.asarray(a).nbytes for a in weights.values())


# --- scoring -----------------------------------------------------------------------------


def _ids_of(features: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(features).to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths.min() != lengths.max()):
        raise ValueError("feature sequences of a batch differ in length")
    flat = features.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(features), -1)


def outputs(weights: dict[str, np.ndarray], features: pa.Array, output: str) -> pa.Array:
    """The ``probability`` or ``doc_vector`` of every feature sequence."""
    ids = _ids_of(features)
    apply = cnn.probabilities if output == "probability" else cnn.document_vectors
    chunks = [apply(weights, ids[start : start + _CHUNK_ROWS]) for start in range(0, ids.shape[0], _CHUNK_ROWS)]
    if any(np.isnan(chunk).any() for chunk in chunks):
        raise ValueError("the model lacks weights for these features, or a weight is not a number")
    flat = np.concatenate(chunks).ravel() if chunks else np.zeros(0)
    if output == "probability":
        return pa.array(flat, pa.float64())
    filters = weights["conv_bias"].shape[0]
    offsets = pa.array(np.arange(0, flat.size + 1, filters, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(flat, pa.float64()))


def _map_records(broadcast, output: str, keep: list[str]):
    def run(batches):
        weights = broadcast.value
        for batch in batches:
            arrays = [batch.column(k) for k in keep] + [outputs(weights, batch.column(_IDS), output)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [output])

    return run


class SentimentModel:
    """A trained classifier held as a weights table ``(tensor, row, vals)``.

    Weights of up to ``broadcast_bytes`` are shipped to every executor; of a
    larger model, tasks get only the embedding rows that their records use.
    """

    def __init__(self, weights: DataFrame | None = None, arrays: dict[str, np.ndarray] | None = None,
                 spark: SparkSession | None = None, broadcast_bytes: int = MODEL_BROADCAST_BYTES):
        if weights is None and arrays is None:
            raise ValueError("a model needs a weights table or weight arrays")
        self._frame = weights
        self._arrays = arrays
        self._size: int | None = None
        self.broadcast_bytes = broadcast_bytes
        self._spark = spark if spark is not None else (weights.sparkSession if weights is not None else None)

    @classmethod
    def from_arrays(cls, spark: SparkSession, arrays: dict[str, np.ndarray]) -> "SentimentModel":
        return cls(arrays={k: np.asarray(v, dtype=np.float32) for k, v in arrays.items()}, spark=spark)

    @property
    def weights(self) -> DataFrame:
        """The weights table; built from the arrays on first use."""
        if self._frame is None:
            self._frame = weights_to_frame(self._spark, self._arrays)
        return self._frame

    def size(self) -> int:
        """Bytes of all weights."""
        if self._size is None:
            if self._arrays is not None:
                self._size = model_bytes(self._arrays)
            else:
                self._size = 4 * (self._frame.agg(F.sum(F.size("vals"))).first()[0] or 0)
        return self._size

    def arrays(self) -> dict[str, np.ndarray]:
        """The weights as arrays on the driver, read once; an error for a model above the limit."""
        if self._arrays is None:
            if self.size() > self.broadcast_bytes:
                raise ValueError(f"model of {self.size()} bytes is too large for the driver; use its weights table")
            self._arrays = frame_to_weights(self.weights)
        return self._arrays

    def _broadcast(self, spark: SparkSession):
        cached = getattr(self, "_shipped", None)
        if cached is not None:
            return cached
        ship_package(spark)
        self._shipped = spark.sparkContext.broadcast(self.arrays())
        return self._shipped

    def _apply(self, records: DataFrame, output: str, out_type: str, features_col: str) -> DataFrame:
        keep = [c for c in records.columns if c != features_col]
        staged = records.select(*keep, F.col(features_col).alias(_IDS))
        fields = [f for f in staged.schema.fields if f.name != _IDS]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        schema = (schema + ", " if schema else "") + f"{output} {out_type}"
        if self.size() > self.broadcast_bytes:
            from sentiflow.operators.large_model import apply_large_model

            return apply_large_model(staged, _IDS, self.weights, output, schema)
        fn = _map_records(self._broadcast(records.sparkSession), output, keep)
        return staged.mapInArrow(fn, schema)

    def transform(self, records: DataFrame, features_col: str = "features") -> DataFrame:
        """Replace ``features_col`` with the positive-sentiment ``probability``.

        Every other column is passed through.  An id without an embedding row
        fails the job.
        """
        return self._apply(records, "probability", "double", features_col)

    def score_complete(self, records: DataFrame, length: int, features_col: str = "features") -> DataFrame:
        """Add ``probability``, null where the features are null or not ``length`` long."""
        complete = F.coalesce(F.size(features_col) == length, F.lit(False))
        stand_in = F.array_repeat(F.lit(0), length)
        staged = records.withColumns({"_complete": complete, "_ids": F.when(complete, F.col(features_col)).otherwise(stand_in)})
        scored = self.transform(staged, "_ids")
        return scored.withColumn("probability", F.when(F.col("_complete"), F.col("probability"))).drop("_complete")

    def encode(self, records: DataFrame, features_col: str = "features") -> DataFrame:
        """Replace ``features_col`` with the max-pooled filter ``doc_vector``."""
        return self._apply(records, "doc_vector", "array<double>", features_col)

    def save(self, path: str, *, overwrite: bool = False) -> None:
        """Write the weights table as Parquet; fails if ``path`` exists unless ``overwrite``."""
        self.weights.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        return cls(spark.read.schema(WEIGHTS_SCHEMA).parquet(path))


def evaluate(scored: DataFrame, group_by: list[str], label_col: str = "label") -> DataFrame:
    """Row count, mean clipped cross-entropy and accuracy per group.

    A row is correct when ``(probability > 0.5)`` as 0.0 or 1.0 equals its
    label, so a label of 0.5 is never correct.
    """
    p = F.col("probability")
    q = F.least(F.greatest(p, F.lit(cnn.CLIP)), F.lit(1 - cnn.CLIP))
    y = F.col(label_col)
    loss = -(y * F.ln(q) + (1 - y) * F.ln(1 - q))
    hit = F.when(F.when(p > 0.5, 1.0).otherwise(0.0) == y, 1.0).otherwise(0.0)
    return scored.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(loss).alias("loss"),
        F.avg(hit).alias("accuracy"),
    )


# --- training ----------------------------------------------------------------------------


@dataclass(frozen=True)
class TrainingSettings:
    """How to train.

    ``shards`` tasks train at the same time, whatever the number of rows, and
    average their weights ``averages_per_epoch`` times per epoch.  Each takes
    1 / ``shards`` of the steps, so its learning rate is ``shards`` times that
    of ``adam``, up to ``max_rate_factor`` times.  Above ``broadcast_bytes`` of
    weights and Adam moments, a shard gets only the embedding rows it uses.
    """

    epochs: int = NUM_EPOCHS
    batch_size: int = BATCH_SIZE
    shuffle_seed: int = SHUFFLE_SEED
    init_seed: int = 0
    shards: int = 4
    averages_per_epoch: int = 2
    max_rate_factor: float = 16.0
    broadcast_bytes: int = MODEL_BROADCAST_BYTES
    filters: int = NUM_FILTERS
    hidden: int = HIDDEN_UNITS
    adam: cnn.AdamSettings = cnn.AdamSettings()

    def shard_adam(self) -> cnn.AdamSettings:
        factor = min(float(self.shards), self.max_rate_factor)
        return replace(self.adam, learning_rate=self.adam.learning_rate * factor)


# Changes are summed as whole multiples of this, so that their order is of no account.
_UNIT = 2.0**-50


class Parameters:
    """All weights and both Adam moments as rows of one width.

    The embedding rows come first; the other tensors follow as one run of
    numbers, cut into rows of the same width and padded with zeros.
    """

    def __init__(self, embedding: np.ndarray, dense: dict[str, np.ndarray]) -> None:
        self.shapes = {name: dense[name].shape for name in cnn.DENSE_TENSORS}
        self.vocabulary = embedding.shape[0]
        self.w = np.concatenate([embedding.astype(np.float32), self._packed(dense, embedding.shape[1])])
        self.m, self.v = np.zeros_like(self.w), np.zeros_like(self.w)

    @staticmethod
    def _packed(dense: dict[str, np.ndarray], width: int) -> np.ndarray:
        flat = np.concatenate([dense[name].ravel() for name in cnn.DENSE_TENSORS]).astype(np.float32)
        return np.pad(flat, (0, -flat.size % width)).reshape(-1, width)

    def dense(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """The tensors other than the embedding, copied out of ``values`` (``w``, ``m`` or ``v``)."""
        sizes = [math.prod(shape) for shape in self.shapes.values()]
        parts = np.split(values[self.vocabulary :].ravel(), np.cumsum(sizes))
        return {name: part.reshape(shape).copy() for (name, shape), part in zip(self.shapes.items(), parts)}

    def weights(self) -> dict[str, np.ndarray]:
        return {**self.dense(self.w), "embedding": self.w[: self.vocabulary].copy()}

    def train(self, batches: list[tuple[np.ndarray, np.ndarray]], t: int, adam: cnn.AdamSettings) -> tuple[np.ndarray, int]:
        """Run Adam over ``batches``; return the rows that changed and the new step count."""
        used = np.zeros(self.vocabulary, bool)
        for ids, _ in batches:
            cnn.check_ids(ids, self.vocabulary)
            used[ids] = True
        row_ids = np.flatnonzero(used)
        parts = {"w": self.w, "m": self.m, "v": self.v}
        state = {name: self.dense(values) for name, values in parts.items()}
        state |= {"emb": self.w[row_ids], "emb_m": self.m[row_ids], "emb_v": self.v[row_ids], "row_ids": row_ids, "t": t}
        new, _losses, _steps = cnn.train_shard(batches, state, adam)
        for name, rows in (("w", "emb"), ("m", "emb_m"), ("v", "emb_v")):
            parts[name][row_ids] = new[rows]
            parts[name][self.vocabulary :] = self._packed(new[name], self.w.shape[1])
        return row_ids, new["t"]

    def with_embedding(self, states: np.ndarray) -> Parameters:
        """These parameters after embedding rows given by their weights and both moments."""
        out = copy.copy(self)
        out.vocabulary = len(states)
        out.w, out.m, out.v = (np.concatenate([part, own]) for part, own in zip(np.split(states, 3, axis=1), (self.w, self.m, self.v)))
        return out

    def add(self, rows: np.ndarray, changes: np.ndarray) -> None:
        w, m, v = np.split(changes, 3, axis=1)
        self.w[rows] += w
        self.m[rows] += m
        self.v[rows] = np.maximum(self.v[rows] + v, 0)

    def add_table(self, means: pa.Table, first: int = 0) -> None:
        """Add changes given as ``row``, counted from ``first``, and ``change``."""
        if means.num_rows:
            flat = means["change"].combine_chunks().flatten().to_numpy()
            self.add(means["row"].to_numpy() - first, flat.reshape(means.num_rows, -1))


def whole_batches(tables: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Training batches ``(ids, labels)`` from rows that are sorted by batch."""
    held = None
    for table in tables:
        part = (table.column("batch_id").to_numpy(), _ids_of(table.column("features")), table.column("label").to_numpy().astype(np.float32))
        if held is not None:
            part = tuple(np.concatenate(pair) for pair in zip(held, part))
        cuts = np.flatnonzero(np.diff(part[0])) + 1
        if len(cuts):
            yield list(zip(np.split(part[1][: cuts[-1]], cuts[:-1]), np.split(part[2][: cuts[-1]], cuts[:-1])))
        held = tuple(column[cuts[-1] if len(cuts) else 0 :] for column in part)
    if held is not None and len(held[0]):
        yield [held[1:]]


def shard_changes(
    start: Parameters, t: int, parts: Iterator[list[tuple[np.ndarray, np.ndarray]]], adam: cnn.AdamSettings, names: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Train on one shard's batches as they stream by; return the rows of parameters that changed.

    ``names`` are the numbers by which other shards know the rows.
    """
    own = copy.deepcopy(start)
    changed = np.zeros(len(own.w), bool)
    for batches in parts:
        rows, t = own.train(batches, t, adam)
        changed[rows] = changed[own.vocabulary :] = True
    rows = np.flatnonzero(changed)
    for begin in range(0, len(rows), _CHANGED_ROWS):
        part = rows[begin : begin + _CHANGED_ROWS]
        moved = np.concatenate([getattr(own, k)[part].astype(np.float64) - getattr(start, k)[part] for k in "wmv"], axis=1)
        units = np.column_stack([np.rint(moved / _UNIT).astype(np.int64), np.ones(len(part), np.int64)])
        named = part if names is None else names[part]
        yield pa.RecordBatch.from_arrays([pa.array(named.astype(np.int32)), lists(units)], names=["row", "units"])


def _shard_trainer(broadcast, adam: cnn.AdamSettings):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, t = broadcast.value
        yield from shard_changes(start, t, whole_batches(tables), adam)

    return run


_CHANGED_ROWS = 10_000


def lists(rows: np.ndarray) -> pa.Array:
    """A 2-D array as an Arrow list column, one list per row."""
    offsets = np.arange(rows.shape[0] + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _mean_changes(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of each parameter row over the shards that changed it; input sorted by row."""

    def means(rows: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        values = (sums[:, :-1] * _UNIT / sums[:, -1:]).astype(np.float32)
        return pa.RecordBatch.from_arrays([pa.array(rows), lists(values)], names=["row", "change"])

    held = None
    for table in tables:
        if table.num_rows == 0:
            continue
        rows = table.column("row").to_numpy()
        units = table.column("units").flatten().to_numpy().reshape(len(rows), -1)
        if held is not None:
            rows, units = np.concatenate([held[0], rows]), np.concatenate([held[1], units])
        starts = np.concatenate([[0], np.flatnonzero(np.diff(rows)) + 1])
        rows, sums = rows[starts], np.add.reduceat(units, starts, axis=0)
        yield means(rows[:-1], sums[:-1])
        held = rows[-1:], sums[-1:]
    if held is not None:
        yield means(*held)


def mean_changes(changes: DataFrame) -> DataFrame:
    """Mean ``change`` of each parameter ``row`` over the shards that changed it."""
    return changes.repartition("row").sortWithinPartitions("row").mapInArrow(_mean_changes, "row int, change array<float>")


CHANGES_SCHEMA = "row int, units array<bigint>"


class _ShippedParameters:
    """Parameters held on the driver and shipped whole to every executor for each average."""

    def __init__(self, spark: SparkSession, parameters: Parameters) -> None:
        self.spark, self.parameters = spark, parameters

    def average(self, examples: DataFrame, t: int, adam: cnn.AdamSettings) -> None:
        """Train all shards on ``examples`` and add the mean of their changes."""
        shipped = self.spark.sparkContext.broadcast((self.parameters, t))
        changes = examples.sortWithinPartitions("_order", "batch_id", "idx").mapInArrow(_shard_trainer(shipped, adam), CHANGES_SCHEMA)
        means = mean_changes(changes).toArrow()
        shipped.unpersist()
        self.parameters.add_table(means)

    def model(self) -> SentimentModel:
        return SentimentModel.from_arrays(self.spark, self.parameters.weights())


def _validation_metrics(model: SentimentModel, validation: DataFrame) -> dict:
    metrics = evaluate(model.transform(validation), []).first()
    return {"n": metrics["n"], "loss": metrics["loss"], "accuracy": metrics["accuracy"]}


@dataclass
class TrainingRun:
    """Result of :func:`fit`: the trained model and the per-epoch history."""

    model: SentimentModel
    history: list[dict] = field(default_factory=list)

    @property
    def weights(self) -> dict[str, np.ndarray]:
        """The final weights as arrays, for a model that fits on the driver."""
        return self.model.arrays()


def fit(
    train: DataFrame,
    initial_embedding: np.ndarray | DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    validation: DataFrame | None = None,
) -> TrainingRun:
    """Train every weight, embeddings included, on ``train``.

    ``train`` has ``batch_id``, ``idx``, ``features`` and ``label``; batches are
    formed before shuffling, so a batch keeps its members in every epoch.  Each
    epoch visits them in the order of a hash of (seed, epoch, batch_id).  The
    rows are dealt to shards by batch and kept there; a shard streams them, so
    its memory does not grow with them.  After each epoch the weights are
    scored on ``validation`` (``label``, ``features``) when it is given.

    An embedding given as a table (``id``, ``vector``), or one above the limit in
    ``settings``, stays in tables throughout; the results are the same.
    """
    spark = train.sparkSession
    ship_package(spark)
    shard = F.pmod(F.xxhash64("batch_id"), F.lit(settings.shards)).cast("int")
    sharded = train.select("batch_id", "idx", "features", "label").repartitionById(settings.shards, shard).persist()
    n_batches = sharded.agg(F.count_distinct("batch_id")).first()[0]
    if n_batches == 0:
        raise ValueError("no training rows")
    if validation is not None:
        validation = validation.select("label", "features").persist()

    in_table = isinstance(initial_embedding, DataFrame)
    width = initial_embedding.select(F.size("vector")).first()[0] if in_table else initial_embedding.shape[1]
    dense = cnn.initial_dense(width, settings.filters, settings.hidden, settings.init_seed)
    # Shipping takes the weights and both Adam moments, four bytes each.
    if in_table or 3 * 4 * initial_embedding.size > settings.broadcast_bytes:
        from sentiflow.operators.large_model import TableParameters

        parameters = TableParameters(initial_embedding, dense, sharded.withColumn("shard", shard), settings)
    else:
        parameters = _ShippedParameters(spark, Parameters(initial_embedding, dense))
    t = 0
    history = []
    scorer = ThreadPoolExecutor(max_workers=1)
    pending = []
    for epoch in range(1, settings.epochs + 1):
        order = batch_order_key(settings.shuffle_seed, epoch=F.lit(epoch), batch_id="batch_id")
        ordered = sharded.withColumn("_order", order)
        for part in range(settings.averages_per_epoch):
            parameters.average(ordered.where(F.pmod("_order", F.lit(settings.averages_per_epoch)) == part), t, settings.shard_adam())
            t += math.ceil(n_batches / settings.shards / settings.averages_per_epoch)
        if validation is not None:
            # Score this epoch's weights while the next epoch trains.
            pending.append((epoch, scorer.submit(_validation_metrics, parameters.model(), validation)))
        else:
            history.append({"epoch": epoch})
    for epoch, future in pending:
        history.append({"epoch": epoch, **future.result()})
    scorer.shutdown()
    sharded.unpersist()
    if validation is not None:
        validation.unpersist()
    return TrainingRun(parameters.model(), history)


def default_embedding_rows(vector_lines: int) -> int:
    """Embedding rows for a vector file: its lines plus padding and unknown rows."""
    return vector_lines + 2


__all__ = [
    "SentimentModel",
    "TrainingSettings",
    "TrainingRun",
    "evaluate",
    "fit",
    "weights_to_frame",
    "frame_to_weights",
    "default_embedding_rows",
]


# --- pipeline stages -----------------------------------------------------------------


class SentimentClassifierModel(Model, TableStage):
    """Pipeline stage that adds ``probability`` to rows with ``features``."""

    def __init__(self, model: SentimentModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset)

    def save_state(self, path: str) -> None:
        self.model.save(path)

    @classmethod
    def from_state(cls, spark: SparkSession, path: str) -> SentimentClassifierModel:
        return cls(SentimentModel.load(spark, path))


class SentimentClassifier(Estimator):
    """Pipeline stage that trains the classifier with :func:`fit`.

    The dataset needs ``batch_id``, ``idx``, ``features`` and ``label``, as
    the batching operators produce them.
    """

    def __init__(self, initial_embedding: np.ndarray | DataFrame, settings: TrainingSettings = TrainingSettings()):
        super().__init__()
        self.initial_embedding = initial_embedding
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> SentimentClassifierModel:
        run = fit(dataset, self.initial_embedding, self.settings)
        return SentimentClassifierModel(run.model)
