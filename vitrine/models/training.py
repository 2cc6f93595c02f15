"""Distributed training by iterative parameter mixing (McDonald et al., NAACL 2010).

Examples are hash-partitioned into shards of bounded size. In each pass, Spark joins every shard to the embedding rows
it references, a task updates them by mini-batch gradient descent, and Spark averages the replicas of each row.
Embedding tables therefore remain DataFrames and can be any size. Only the dense layers, whose size is fixed by the
architecture, are broadcast. A task reuses them and their optimizer state across several shards and emits them once.
Likewise, rows common to a task's shards can be sent just once, and the task pre-aggregates its own replicas of a row.

Embedding rows are keyed by (feature, value), so a model's parameter table is also its training vocabulary.
"""

from __future__ import annotations

import json
import logging
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from math import ceil
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from vitrine.functions.draws import DEFAULT_SEED
from vitrine.functions.matrices import (
    compress_rows,
    find_indices,
    to_list_array,
    to_vectors,
)
from vitrine.models.layers import Optimizer
from vitrine.models.saved import IncompleteModelError
from vitrine.models.shard import NEGATIVES_FRAME, STORED_FRAME, InputSpec, Shard
from vitrine.operators.pooling import mean_pool_vectors
from vitrine.operators.skew import skew_join
from vitrine.operators.vocabulary import VOCABULARY_KEY
from vitrine.runtime import materialize
from vitrine.sources.store import StoredTable

MIN_TASKS = 8
SHARDS_PER_TASK = 16
# Keys with up to this many examples stay in one shard; larger keys are salted across several.
EXAMPLES_KEPT_TOGETHER = 1024
# Dense weights are averaged in chunks of this many values to spread a large layer across tasks.
WEIGHT_PIECE = 4096
# A task flushes a feature's updated embedding rows once they hold this many values.
MOVED_VALUES = 24_000_000
# Approximate per-task memory budget, in bytes, for rows shared between shards.
SHARED_BYTES = 200_000_000
# Per-row memory overhead in bytes, excluding vectors.
_ROW_OVERHEAD = 200
# Maximum rows per batch returned to Spark.
RETURNED_ROWS = 10_000

_LOG = logging.getLogger(__name__)
_ROWS = "feature string, value string, weight double, vector array<float>"
# Reserved feature names for the non-embedding rows of the parameter table.
_WEIGHTS, _LOSS, _SETTINGS = "#weights", "#loss", "#settings"
# Averaging weight of a row's previous value, small enough to matter only if no shard updated the row.
_CARRIED_OVER = 1e-30

# Named DataFrames that each have a ``shard`` column.
Frames = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters. Each pass runs ``local_epochs`` on every shard and then averages the parameters.

    If ``min_gain`` is set, training stops early once a pass's relative loss improvement falls below it.
    """

    passes: int = 3
    local_epochs: int = 2
    batch_size: int = 256
    dense_rate: float = 0.003
    embedding_rate: float = 0.1
    shrinkage: float = 0.0
    shard_examples: int = 65_536
    seed: int = DEFAULT_SEED
    min_gain: float | None = None

    def shards(self, examples: int) -> int:
        """Return the shard count needed to bound shard size, rounded up to a multiple of ``MIN_TASKS`` for balance."""
        return MIN_TASKS * max(1, ceil(examples / self.shard_examples / MIN_TASKS))


class Objective(Protocol):
    """A model's loss function on one shard."""

    def begin_epoch(self, epoch: int) -> None:
        """Refresh any per-epoch state. ``epoch`` is zero-based within the pass."""

    def loss(self, rows: np.ndarray, rng: np.random.Generator) -> float:
        """Return the summed loss of a batch and accumulate its gradients in the shard's parameters."""


class Architecture(Protocol):
    """A dataclass of JSON-serializable settings that defines a model."""

    @property
    def inputs(self) -> Sequence[InputSpec]:
        """The input specs of the frames the model reads."""

    def initial_weights(self, rng: np.random.Generator) -> dict[str, np.ndarray]:
        """Return the initial dense weights."""

    def objective(self, shard: Shard) -> Objective:
        """Build the objective for a shard, which must have a frame named ``examples``."""


def assign_shards(
    rows: DataFrame, key: str, shards: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``shard`` column by hashing ``key``. If ``within`` is given, salt hot keys by a hash of those columns."""
    salt = lit(0)
    df = rows
    if within:
        salt_buckets_df = rows.groupBy(key).agg(
            F.ceil(F.count("*") / EXAMPLES_KEPT_TOGETHER).alias("_pieces")
        )
        df = skew_join(rows, salt_buckets_df, [key])
        salt = pmod(xxhash64(*within), "_pieces")
    return df.select(
        *rows.columns, pmod(xxhash64(key, salt), lit(shards)).cast("int").alias("shard")
    )


def with_compressed_features(rows: DataFrame) -> DataFrame:
    """Compress the wide ``features`` column up front to reduce the cost of later shuffles, sorts and transfers."""
    return rows.withColumn("features", arrow_udf(compress_rows, "binary")("features"))


def _task_count(shards: int) -> int:
    return max(MIN_TASKS, ceil(shards / SHARDS_PER_TASK))


def assign_shard_groups(
    rows: DataFrame, shards: int, group_size: int = SHARDS_PER_TASK
) -> DataFrame:
    """Reassign each row to its shard's group, made up of ``group_size`` consecutive shards of the same task.

    A negative ``shard`` identifies a group: it is the bitwise complement of the group's first shard ID.
    """
    num_tasks = _task_count(shards)
    shard = col("shard")
    return rows.withColumn(
        "shard",
        bitwise_not(shard - shard % (num_tasks * group_size) + shard % num_tasks),
    )


def merge_shard_lookups(
    lookups_df: DataFrame, shards: int, row_bytes: float
) -> DataFrame:
    """Deduplicate (shard, key) lookups across as many of a task's shards as the memory budget allows.

    Shards are hash-partitioned, so the first task is representative. Group size affects performance, not results.
    """
    num_tasks = _task_count(shards)
    group_size = SHARDS_PER_TASK
    if shards > num_tasks:
        grouped_by_key = lookups_df.where(col("shard") % num_tasks == 0).groupBy(
            *lookups_df.drop("shard").columns
        )
        new_key_counts = sorted(
            grouped_by_key.agg(F.min("shard").alias("shard"))
            .groupBy("shard")
            .count()
            .collect()
        )
        fits_in_memory = (
            np.cumsum([count for _, count in new_key_counts])
            * (row_bytes + _ROW_OVERHEAD)
            <= SHARED_BYTES
        )
        if not fits_in_memory.all():
            group_size = max(1, int(fits_in_memory.sum()))
    return assign_shard_groups(lookups_df, shards, group_size).distinct()


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard, containing its own rows followed by those shared by its group."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.sort(
                np.unique(batch["shard"].to_numpy(), return_index=True)[1]
            )
            yield from (
                batch[start:end] for start, end in pairwise([*offsets, len(batch)])
            )

    shared_batches = []
    for shard, shard_batches in groupby(
        split_by_shard(), lambda chunk: chunk["shard"][0].as_py()
    ):
        if shard < 0:
            shared_batches.clear()
            shared_batches.extend(shard_batches)
        else:
            yield pa.Table.from_batches([*shard_batches, *shared_batches])


def _fill_list_placeholders(rows: DataFrame) -> DataFrame:
    """Tag each row with its ``frame`` index, and replace null lists in the other frames' columns with empty ones.

    Spark checks an Arrow batch's size after every row, at a cost linear in the number of trailing null lists.
    """
    frame_fields = rows.drop("shard").schema
    filled_cols = []
    for frame in frame_fields:
        placeholders = [
            array() if isinstance(subfield.dataType, ArrayType) else lit(None)
            for subfield in frame.dataType
        ]
        filled_cols.append(
            coalesce(frame.name, struct(*placeholders).cast(frame.dataType)).alias(
                frame.name
            )
        )
    frame_index = coalesce(
        *[when(col(name).isNotNull(), i) for i, name in enumerate(frame_fields.names)]
    )
    return rows.select("shard", frame_index.alias("frame"), *filled_cols)


def _strip_list_placeholders(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = {"shard": batch["shard"]}
    for frame_index, name in enumerate(batch.column_names[2:]):
        is_placeholder = pc.not_equal(batch["frame"], frame_index)
        columns[name] = pa.StructArray.from_arrays(
            batch[name].flatten(), fields=list(batch[name].type), mask=is_placeholder
        )
    return pa.record_batch(columns)


def _pack_by_shard(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch into one binary ``pack`` per shard, so Spark has far fewer rows to shuffle and sort."""
    for batch in filter(len, batches):
        batch = batch.sort_by("shard")
        shard_ids, offsets = np.unique(batch["shard"].to_numpy(), return_index=True)
        rows = batch.select(schema.names).cast(schema)
        payloads = [
            rows[start:end].serialize().to_pybytes()
            for start, end in pairwise([*offsets, len(rows)])
        ]
        yield pa.record_batch(
            {
                "shard": pa.array(shard_ids, pa.int32()),
                "pack": pa.array(payloads, pa.binary()),
            }
        )


def _unpack_frame(rows: pa.Table, name: str, schema: pa.Schema) -> pa.Table:
    """Return a shard's table with the packed frame ``name`` deserialized back into rows."""
    payloads = pc.struct_field(rows[name].drop_null(), "pack")
    frame = pa.Table.from_batches(
        [pa.ipc.read_record_batch(payload.as_buffer(), schema) for payload in payloads],
        schema,
    )
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in frame.columns], fields=list(schema)
    )
    return pa.concat_tables(
        [rows.drop_columns(name), pa.table({name: structs})], promote_options="default"
    )


def _run(
    model: Model,
    frames: Frames,
    shards: int,
    task: Callable[..., Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Call ``task(dense weights, shard tables)`` per partition. Each table has a shard's rows and stored embeddings."""
    lookup_dfs = []
    for spec in model.architecture.inputs:
        key_structs = [
            struct(lit(feature), col(feature).cast("string"))
            for feature in spec.embedded
        ]
        if key_structs and spec.frame in frames and model.parameters is not None:
            lookup_dfs.append(
                frames[spec.frame]
                .select("shard", inline(array(*key_structs)))
                .toDF("shard", *VOCABULARY_KEY)
            )
    if lookup_dfs:
        embedding_keys_df = reduce(DataFrame.union, lookup_dfs).dropna().distinct()
        frames = {
            **frames,
            STORED_FRAME: skew_join(
                embedding_keys_df, model.parameters, VOCABULARY_KEY
            ),
        }

    negatives_schema = None
    if NEGATIVES_FRAME in frames:
        negatives_schema = to_arrow_schema(
            frames[NEGATIVES_FRAME].drop("shard").schema.toNullable()
        )
        frames = {
            **frames,
            NEGATIVES_FRAME: frames[NEGATIVES_FRAME].mapInArrow(
                partial(_pack_by_shard, negatives_schema), "shard int, pack binary"
            ),
        }

    struct_dfs = []
    for name, frame in frames.items():
        frame_schema = frame.drop("shard").schema.toNullable()
        struct_dfs.append(
            frame.select(
                "shard", struct(*frame_schema.names).cast(frame_schema).alias(name)
            )
        )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    broadcast_weights = combined_df.sparkSession.sparkContext.broadcast(model.weights)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = _iter_shards(map(_strip_list_placeholders, batches))
        if negatives_schema is not None:
            tables = map(
                partial(_unpack_frame, name=NEGATIVES_FRAME, schema=negatives_schema),
                tables,
            )
        for result in task(broadcast_weights.value, tables):
            yield from result.to_batches(RETURNED_ROWS)

    num_tasks = _task_count(shards)
    shard = col("shard")
    partitioned_df = combined_df.repartitionById(
        num_tasks, greatest(shard, bitwise_not(shard)) % num_tasks
    )
    # Sort each group's shared rows immediately before the rows of its first shard.
    sort_key = when(shard < 0, 2 * bitwise_not(shard)).otherwise(2 * shard + 1)
    return _fill_list_placeholders(
        partitioned_df.sortWithinPartitions(sort_key)
    ).mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class Model:
    """An architecture with its dense weights and, once trained, its (feature, value, vector) table and mean loss.

    ``notes`` holds the JSON-serializable metadata needed to encode inputs consistently between training and serving.
    """

    architecture: Architecture
    weights: dict[str, np.ndarray]
    parameters: DataFrame | None = None
    loss: float | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls, architecture: Architecture, parameters: DataFrame, seed: int = DEFAULT_SEED
    ) -> Model:
        """Build a model from a parameter table. Dense weights missing from the table keep their initial values."""
        weights = architecture.initial_weights(np.random.default_rng(seed))
        loss = None
        dense_rows = parameters.where(col("feature").isin(_WEIGHTS, _LOSS)).toArrow()
        for feature, value, vector in zip(
            dense_rows["feature"].to_pylist(),
            dense_rows["value"].to_pylist(),
            dense_rows["vector"],
        ):
            if feature == _LOSS:
                loss = vector[0].as_py()
            else:
                name, start = value.split(":")
                weights[name].reshape(-1)[int(start) :][: len(vector)] = vector.values
        return cls(architecture, weights, parameters, loss)

    def apply(
        self,
        frames: Frames,
        shards: int,
        task: Callable[[Shard], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run inference on sharded frames. Values not seen in training are treated as out of vocabulary.

        Uses double precision so that a row's result does not depend on the other rows in its batch.
        """
        input_specs = self.architecture.inputs

        def predict_shards(
            weights: Mapping[str, np.ndarray], tables: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            float64_weights = {
                name: weight.astype(np.float64) for name, weight in weights.items()
            }
            return (task(Shard(input_specs, float64_weights, rows)) for rows in tables)

        return _run(self, frames, shards, predict_shards, schema)

    def with_encodings(self, rows: DataFrame, **notes: Any) -> Model:
        """Return a copy with extra (feature, value, vector) rows and the given notes. Both persist with the model."""
        return replace(self, parameters=self.parameters.unionByName(rows), notes=notes)

    def save(self, table: StoredTable) -> None:
        """Write settings and parameters as one new version, so an interrupted save leaves the previous model intact."""
        settings = {
            "architecture": asdict(self.architecture),
            "notes": self.notes,
            "rows": self.parameters.count(),
        }
        settings_df = (
            table.spark.range(1)
            .select(lit(_SETTINGS), lit(json.dumps(settings)))
            .toDF(*VOCABULARY_KEY)
        )
        table.replace(
            self.parameters.unionByName(settings_df, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, table: StoredTable, kind: Callable[..., Architecture]) -> Model:
        """Load the latest saved model of architecture ``kind``. Raise ``IncompleteModelError`` if data is missing."""
        if not table.exists():
            raise IncompleteModelError(
                f"{table.path} is missing or was not written to its end"
            )
        df = table.read()
        is_settings = col("feature") == _SETTINGS
        settings_json, row_count = df.agg(
            F.max(when(is_settings, col("value"))), count_if(~is_settings)
        ).first()
        if (
            settings_json is None
            or (settings := json.loads(settings_json))["rows"] != row_count
        ):
            raise IncompleteModelError(
                f"{table.path} does not hold the files that were saved"
            )
        return replace(
            cls.of(kind(**settings["architecture"]), df.where(~is_settings)),
            notes=settings["notes"],
        )


def _parameter_rows(
    feature: str, values: Sequence[str], weights: np.ndarray | float, vectors: pa.Array
) -> pa.Table:
    keys = {
        "feature": pa.repeat(feature, len(vectors)),
        "value": pa.array(values, pa.string()),
    }
    return pa.table(
        {**keys, "weight": weights * np.ones(len(vectors)), "vector": vectors}
    )


class _RowUpdateAccumulator:
    """Accumulates weighted sums of one feature's updated embedding rows across a task's shards."""

    def __init__(self, width: int):
        self.values = pa.array([], pa.string())
        self.weights = np.zeros(0)
        self.sums = np.zeros((0, width))

    def add(self, values: pa.Array, weights: np.ndarray, rows: np.ndarray) -> None:
        indices = find_indices(values, self.values)
        new_positions = np.flatnonzero(indices < 0)
        if len(new_positions):
            indices[new_positions] = len(self.values) + np.arange(len(new_positions))
            self.values = pa.concat_arrays([self.values, values.take(new_positions)])
            self.weights = np.pad(self.weights, (0, len(new_positions)))
            # Resize in place: this is the task's largest array, and a copy would double its memory use.
            self.sums.resize((len(self.values), self.sums.shape[1]), refcheck=False)
        self.weights[indices] += weights
        for chunk in np.array_split(
            np.arange(len(indices)), 1 + len(indices) // WEIGHT_PIECE
        ):
            self.sums[indices[chunk]] += (
                weights[chunk, None].astype(np.float64) * rows[chunk]
            )

    def means(self, feature: str) -> pa.Table:
        means = np.divide(
            self.sums, self.weights[:, None], out=np.empty(self.sums.shape, np.float32)
        )
        return _parameter_rows(feature, self.values, self.weights, to_vectors(means))


def train_shards(
    architecture: Architecture,
    schedule: Schedule,
    pass_number: int,
    weights: Mapping[str, np.ndarray],
    tables: Iterator[pa.Table],
) -> Iterator[pa.Table]:
    """Train on each shard sequentially and yield the updated parameters with their averaging weights."""
    optimizer = Optimizer(
        weights, schedule.dense_rate, schedule.embedding_rate, schedule.shrinkage
    )
    total_examples = 0
    total_loss = 0.0
    accumulators = {}
    for rows in tables:
        shard = Shard(architecture.inputs, weights, rows, schedule.seed)
        num_examples = len(shard.frames["examples"])
        weights = shard.parameters.weights
        rng = np.random.default_rng(
            [schedule.seed, pass_number, rows["shard"][0].as_py()]
        )
        del rows
        objective = architecture.objective(shard)
        optimizer.begin_shard(shard.parameters)
        for epoch in range(schedule.local_epochs):
            objective.begin_epoch(epoch)
            for batch in np.array_split(
                rng.permutation(num_examples), ceil(num_examples / schedule.batch_size)
            ):
                total_loss += objective.loss(batch, rng)
                optimizer.step()
        total_examples += num_examples
        for feature, table in shard.parameters.tables.items():
            row_weights = optimizer.evidence(feature)[:-1]
            updated_indices = np.flatnonzero(row_weights)
            accumulator = accumulators.setdefault(
                feature, _RowUpdateAccumulator(table.shape[1])
            )
            accumulator.add(
                shard.values[feature].take(updated_indices),
                row_weights[updated_indices],
                table[updated_indices],
            )
            if accumulator.sums.size >= MOVED_VALUES:
                yield accumulators.pop(feature).means(feature)
        # Free memory before loading the next shard.
        del shard, objective
    yield from (
        accumulator.means(feature) for feature, accumulator in accumulators.items()
    )
    if total_examples:
        mean_loss = np.float32([[total_loss / total_examples / schedule.local_epochs]])
        yield _parameter_rows(_LOSS, [""], total_examples, to_vectors(mean_loss))
        for name, weight in weights.items():
            offsets = np.arange(0, weight.size, WEIGHT_PIECE)
            chunks = to_list_array(
                weight.ravel(), np.minimum(weight.size - offsets, WEIGHT_PIECE)
            )
            yield _parameter_rows(
                _WEIGHTS,
                [f"{name}:{start}" for start in offsets],
                total_examples,
                chunks,
            )


def train(
    architecture: Architecture,
    build_frames: Callable[[Model, int], Frames],
    shards: int,
    schedule: Schedule,
    start: Model | None = None,
) -> Iterator[Model]:
    """Yield the model after each pass, optionally warm-starting from ``start``. Rows without new data are unchanged.

    ``build_frames`` takes the current model and the pass number, and returns the input frames for that pass.
    """
    model = start or Model(
        architecture, architecture.initial_weights(np.random.default_rng(schedule.seed))
    )
    for pass_number in range(schedule.passes):
        task = partial(train_shards, architecture, schedule, pass_number)
        replicas_df = _run(model, build_frames(model, pass_number), shards, task, _ROWS)
        if model.parameters is not None:
            replicas_df = replicas_df.unionByName(
                model.parameters.withColumn("weight", lit(_CARRIED_OVER))
            )
        averaged_df = mean_pool_vectors(replicas_df, VOCABULARY_KEY, small_groups=True)
        parameters_df = materialize(
            averaged_df.select(*VOCABULARY_KEY, col("vector").cast("array<float>"))
        )
        previous_loss = model.loss or 0.0
        model = Model.of(architecture, parameters_df, schedule.seed)
        _LOG.info(
            "pass %d of %d on %d shards: loss %s",
            pass_number + 1,
            schedule.passes,
            shards,
            model.loss,
        )
        yield model
        if (
            pass_number
            and schedule.min_gain is not None
            and (model.loss or 0.0) >= (1 - schedule.min_gain) * previous_loss
        ):
            return


def last(models: Iterator[Model]) -> Model:
    """Run training to completion and return the final model."""
    return deque(models, maxlen=1).pop()
