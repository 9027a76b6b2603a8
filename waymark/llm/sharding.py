"""Size-balanced sharding over a fixed set of virtual slots.

Records are hashed to slots by text, so identical texts are colocated. A small, versioned map assigns whole slots to
shards. When the corpus or the shard count changes, the map is updated and only the reassigned slots move.

Records are processed with DataFrame expressions only. Planning the map needs just the total size of each slot.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, octet_length, pmod, when, xxhash64

from waymark.llm.rows import create_literal_df, with_running_total
from waymark.llm.text import text_or_empty
from waymark.sources import files
from waymark.sources.scratch import stage

VIRTUAL_SLOTS = 4096
TOLERANCE = 0.01
_SLOT_MAP_SCHEMA = (
    "virtual_slot int, shard int, bytes long, scattered boolean, shards int"
)


@dataclass(frozen=True)
class SlotMap:
    """The shard assignment and last measured size in bytes of each virtual slot.

    ``scattered`` holds the skewed slots that exceed the target shard size. Their records are rehashed by id across
    all slots.
    """

    version: int
    shards: int
    shard_of: tuple[int, ...]
    slot_bytes: tuple[int, ...]
    scattered: frozenset[int]

    def virtual_slot(self) -> Column:
        return _virtual_slot(len(self.shard_of), self.scattered)

    def shard(self) -> Column:
        return from_json(lit(str([*self.shard_of])), "array<int>")[self.virtual_slot()]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish this version atomically. An existing version is never overwritten."""
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        path = f"{folder}/version={self.version}"
        if files.exists(spark, path):
            raise FileExistsError(f"{path} has been published already")
        rows = (
            dict(
                virtual_slot=slot,
                shard=shard,
                bytes=size,
                scattered=slot in self.scattered,
                shards=self.shards,
            )
            for slot, (shard, size) in enumerate(zip(self.shard_of, self.slot_bytes))
        )
        create_literal_df(spark, rows, _SLOT_MAP_SCHEMA).write.parquet(temp_path)
        files.move(spark, temp_path, path)


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map from ``folder``. Without ``version``, return the latest, or None if none is published."""
    if version is None:
        versions = [
            int(path.rpartition("=")[2])
            for path in files.glob_paths(spark, f"{folder}/version=*")
        ]
        return load_slot_map(spark, folder, max(versions)) if versions else None
    rows = sorted(
        spark.read.schema(_SLOT_MAP_SCHEMA)
        .parquet(f"{folder}/version={version}")
        .collect()
    )
    skewed_slots = frozenset(row.virtual_slot for row in rows if row.scattered)
    return SlotMap(
        version,
        rows[0].shards,
        *zip(*((row.shard, row.bytes) for row in rows)),
        skewed_slots,
    )


def record_size() -> Column:
    """Return the UTF-8 byte length of the text, plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def balance_shards(
    docs: DataFrame,
    num_shards: int,
    folder: str,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Measure the slot sizes of ``docs``, then save the next version of the slot map to ``folder`` and return it.

    The first version fixes the number of ``slots``; choose a few hundred per shard. Later versions move slots only
    until shard sizes differ by at most ``tolerance`` times their mean. Empty input also produces a valid map.
    """
    spark = docs.sparkSession
    previous_map = load_slot_map(spark, folder) or SlotMap(
        0, 0, (num_shards,) * slots, (), frozenset()
    )
    slots = len(previous_map.shard_of)
    skewed_slots = previous_map.scattered
    if not 1 <= num_shards <= slots:
        raise ValueError(f"{slots} slots allow 1 to {slots} shards")
    sizes = _measure_slot_sizes(docs, slots, skewed_slots)
    target_size = sum(sizes) / num_shards
    if (
        oversized_slots := {
            slot for slot, size in enumerate(sizes) if size > target_size
        }
        - skewed_slots
    ):
        skewed_slots |= oversized_slots
        sizes = _measure_slot_sizes(docs, slots, skewed_slots)
    shard_of = rebalance_slots(
        previous_map.shard_of, sizes, num_shards, tolerance * target_size
    )
    slot_map = SlotMap(
        previous_map.version + 1, num_shards, shard_of, sizes, skewed_slots
    )
    slot_map.save(spark, folder)
    return slot_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns, without a shuffle.

    Null text is treated as empty. Duplicate rows are kept and share a shard. Empty input returns an empty DataFrame.
    """
    return docs.withColumns(
        {"virtual_slot": slot_map.virtual_slot(), "shard": slot_map.shard()}
    )


def add_shard_positions(sharded_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, a contiguous zero-based index within each ``shard``, ordered by a hash of ``key_cols``."""
    return with_running_total(
        stage(sharded_df), ["shard"], lit(1), xxhash64(*key_cols), "position", key_cols
    )


def find_moved_records(
    docs: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard differs between two maps, with the ``assign_shards`` columns and ``old_shard``."""
    return (
        assign_shards(docs, new_map)
        .withColumn("old_shard", old_map.shard())
        .filter("shard != old_shard")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write ``docs`` as Parquet, partitioned by shard. ``path`` must not already exist.

    Multiple tasks write each shard. Files are sorted by slot, so reading one slot can skip the others.
    """
    sort_cols = ("shard", "virtual_slot", "doc_id")
    sorted_df = (
        assign_shards(docs, slot_map)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _virtual_slot(slots: int, skewed_slots: frozenset[int]) -> Column:
    by_text = pmod(xxhash64(text_or_empty()), lit(slots))
    by_id = pmod(xxhash64("doc_id"), lit(slots))
    return (
        when(by_text.isin(*skewed_slots), by_id).otherwise(by_text)
        if skewed_slots
        else by_text
    ).cast("int")


def _measure_slot_sizes(
    docs: DataFrame, slots: int, skewed_slots: frozenset[int]
) -> tuple[int, ...]:
    size_by_slot = dict(
        docs.groupBy(_virtual_slot(slots, skewed_slots))
        .agg(F.sum(record_size()))
        .collect()
    )
    return tuple(size_by_slot.get(slot, 0) for slot in range(slots))


def rebalance_slots(
    shard_of: Sequence[int], sizes: Sequence[int], num_shards: int, max_gap: float
) -> tuple[int, ...]:
    """Reassign slots until shard sizes differ by at most ``max_gap`` bytes, or no single move improves the balance.

    Slots without a valid shard are assigned first, in descending size order, each to the least loaded shard.
    """
    shard_slots = [set() for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign_slot(slot: int, shard: int) -> None:
        shard_slots[shard].add(slot)
        loads[shard] += sizes[slot]

    for slot in sorted(
        range(len(sizes)), key=lambda slot: (shard_of[slot] >= num_shards, -sizes[slot])
    ):
        if shard_of[slot] < num_shards:
            assign_slot(slot, shard_of[slot])
        else:
            # Balance empty slots by slot count, since future records will fill them evenly.
            assign_slot(
                slot,
                min(
                    range(num_shards),
                    key=lambda i: loads[i] if sizes[slot] else len(shard_slots[i]),
                ),
            )

    while move := _find_best_move(shard_slots, loads, sizes, max_gap):
        slot, source, target = move
        shard_slots[source].remove(slot)
        loads[source] -= sizes[slot]
        assign_slot(slot, target)
    shard_by_slot = {
        slot: shard
        for shard, assigned_slots in enumerate(shard_slots)
        for slot in assigned_slots
    }
    return tuple(shard_by_slot[slot] for slot in range(len(sizes)))


def _find_best_move(
    shard_slots: list[set[int]], loads: list[int], sizes: Sequence[int], max_gap: float
) -> tuple[int, int, int] | None:
    """Return the next move as ``(slot, source, target)``, or None if there is none.

    The source is the most loaded shard with a movable slot, and the target is the least loaded shard. The slot is
    chosen by size to bring one of the two close to the mean load.
    """
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    mean_load = sum(loads) / len(loads)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        if gap > max_gap and (
            candidates := [
                slot for slot in shard_slots[source] if 0 < sizes[slot] < gap
            ]
        ):
            ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
            return (
                min(candidates, key=lambda slot: (abs(sizes[slot] - ideal_size), slot)),
                source,
                target,
            )
    return None
