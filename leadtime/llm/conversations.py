"""Repair chat logs so that user and assistant turns alternate after an optional system turn.

Text stays in the JVM; only a signature of one letter per turn is passed to ``leadtime.llm.alignment``. A conversation
of typical length is shuffled once and repaired as a single row. Longer ones are range-partitioned and split into
*sections*. Each section's repair cost is computed for every pair of start and end states, a minimum-cost path is
found from those costs alone, and each section is then repaired between its chosen states. Both approaches give
the same result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    greatest,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
    unhex,
    upper,
    when,
)

from leadtime.llm.alignment import (
    END,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    find_min_cost_path,
    find_min_cost_repair,
    iter_repaired_turns,
)
from leadtime.llm.batches import Batches, map_batches, rebatch_by_key
from leadtime.llm.documents import lookup, staged
from leadtime.llm.words import WHITESPACE
from leadtime.operators.joins import broadcast_if_small
from leadtime.session import add_package_to_worker_path

SECTION_TURNS = 1024
ROLES = {"u": "user", "a": "assistant"}
VALID_TRANSITIONS = ("su", "ua", "au")
SENTENCE_ENDS = ".!?"
FAULTS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SECTION_KEYS = ["conv_id", "section"]
_STEP_TYPE = pa.struct({"edit": pa.string(), "source": pa.int32(), "role": pa.string()})
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)
_TRANSITION_COST_TYPE = pa.struct(
    {
        "states": pa.string(),
        "cost": pa.int64(),
        "rank": pa.int32(),
        "length": pa.int64(),
    }
)


@dataclass(frozen=True)
class RepairResults:
    """Output of ``repair_conversations``: one row per unsplit conversation, and one per section of the long ones."""

    whole: DataFrame
    sections: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``(conv_id, turn, role, text, edit, source_turn)``, renumbered from 0."""
        combined = (
            self.whole
            if self.sections is None
            else self.whole.unionByName(self.sections)
        )
        exploded = combined.select(
            "conv_id", "offset", posexplode("repaired").alias("place", "repaired")
        )
        return exploded.select("conv_id", expr("offset + place AS turn"), "repaired.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)`` rows.

        There is one row per conversation. ``gaps`` counts missing turn numbers between the first and last turn, and
        ``illegal`` counts invalid role transitions between adjacent turns. The digest covers the repaired
        ``role:text`` lines. A ``conv_id`` in ``expected`` with no turns gets zeros, an empty audit and the digest
        of an empty string.
        """
        digest = sha2(_transcript(), 256).alias("repaired_sha256")
        report = self.whole.select("conv_id", *METRIC_COLUMNS, "audit", digest)
        if self.sections is not None:
            audit = array_join(
                sort_array(collect_list(struct("section", "audit")))["audit"], ""
            )
            sums = (try_sum(name).alias(name) for name in METRIC_COLUMNS)
            totals = self.sections.groupBy("conv_id").agg(*sums, audit.alias("audit"))
            report = report.unionByName(
                totals.join(_compute_streaming_digests(self.sections), "conv_id")
            )
        if expected is not None:
            expected_ids = (
                expected.select(col("conv_id").cast("long").alias("conv_id"))
                .dropna()
                .distinct()
            )
            defaults = dict.fromkeys(METRIC_COLUMNS, 0) | {
                "audit": "",
                "repaired_sha256": hashlib.sha256().hexdigest(),
            }
            report = report.join(expected_ids, "conv_id", "full").fillna(defaults)
        return report.withColumn("gaps", col("gaps").try_cast("long"))


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), section_turns: int = SECTION_TURNS
) -> RepairResults:
    """Find the minimum-cost edits that make each conversation in ``(conv_id, turn, role, text)`` valid.

    A turn has at most one fault, checked in this order: ``blank`` if it contains only ASCII whitespace,
    ``duplicate`` if an earlier turn has the same role and text, and ``truncated`` if it lacks sentence-ending
    punctuation. Blank and duplicate turns must be deleted. Any other turn may be kept, deleted, or reassigned to the
    user or assistant, and an empty turn of either role may be inserted anywhere. Roles are identified by their first
    letter. Cost ties go to the repair whose audit sorts first alphabetically.

    Turns are sorted by number (nulls first), then role and text. A null role or text is treated as empty, repeated
    rows count as duplicates, and rows with a null ``conv_id`` are dropped. Texts and conversations may be of any
    length, extra columns are ignored, and empty input returns empty results.
    """
    costs.check()
    numeric_cols = (col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = df.select(*numeric_cols, *string_cols).filter(isnotnull("conv_id"))
    oversized_ids = broadcast_if_small(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > section_turns)
        .select("conv_id")
    )
    if oversized_ids.isEmpty():
        return RepairResults(
            _repair_sections(_group_whole_conversations(turns), costs), None
        )
    sections = _with_section_states(
        _split_into_sections(
            turns.join(oversized_ids, "conv_id", "left_semi"), section_turns
        ),
        costs,
    )
    unsplit = _group_whole_conversations(
        turns.join(oversized_ids, "conv_id", "left_anti")
    )
    return RepairResults(
        _repair_sections(unsplit, costs),
        staged(_repair_sections(sections, costs), "repaired-sections"),
    )


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    grouped = (
        turns.repartition("conv_id")
        .withColumn("repeated", is_duplicate)
        .groupBy("conv_id")
        .agg(_collect_turns())
    )
    section_cols = {name: lit(0).cast("long") for name in ("section", "offset")}
    previous_turn = lit(None).cast("struct<turn: long, role: string>")
    return grouped.withColumns(
        section_cols | {"entry": lit(START), "goal": lit(END), "before": previous_turn}
    )


def _split_into_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Split conversations into ``(conv_id, section, turns)`` rows. Section ids are increasing but not consecutive."""
    # Materialize a unique row id so that even identical rows can be spread across tasks, consistently on retries.
    with_ids = staged(
        turns.withColumn("place", monotonically_increasing_id()), "long-conversations"
    )
    ordered = with_ids.repartitionByRange(*with_ids.columns).sortWithinPartitions(
        *with_ids.columns
    )
    derived_cols = {
        "place": monotonically_increasing_id(),
        "digest": unhex(sha2("text", 256)),
    }
    indexed = staged(ordered.withColumns(derived_cols), "ordered-turns")
    dedup_keys = ["conv_id", "role", "digest"]
    duplicates = (
        indexed.groupBy(dedup_keys)
        .agg(F.min("place").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    flagged = indexed.join(
        lookup(duplicates, "repeated-turns"), dedup_keys, "left"
    ).withColumns(
        {
            "repeated": expr("nvl(place > first, false)"),
            "section": expr(f"place div {section_turns:d}"),
        }
    )
    return staged(
        flagged.repartition(*_SECTION_KEYS)
        .groupBy(_SECTION_KEYS)
        .agg(_collect_turns()),
        "sections",
    )


def _collect_turns() -> Column:
    """Return an aggregate expression that collects turns in order and labels each with its fault, if any."""
    trimmed = rtrim("text", lit(WHITESPACE.decode()))
    is_complete = greatest(
        *(trimmed.endswith(punctuation) for punctuation in SENTENCE_ENDS)
    )
    fault = (
        when(trimmed == "", "blank")
        .when(col("repeated"), "duplicate")
        .when(~is_complete, "truncated")
    )
    turns = collect_list(
        struct("turn", "role", "text", "repeated", fault.alias("fault"))
    )
    return sort_array(turns).alias("turns")


def _signature() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = left(turn["role"], lit(1))
        role_code = when(initial.isin("s", *ROLES), initial).otherwise("x")
        turn_code = when(turn["fault"].isNull(), role_code).when(
            turn["fault"] == "truncated", upper(role_code)
        )
        return turn_code.otherwise(UNUSABLE)

    return array_join(transform("turns", encode_turn), "")


def _with_section_states(sections: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each section's ``entry`` and ``goal`` states, preceding turn (``before``) and output turn ``offset``."""

    @arrow_udf("array<struct<states: string, cost: long, rank: int, length: long>>")
    def compute_costs(signatures: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_transition_costs(signature, costs)
                for signature in signatures.to_pylist()
            ],
            pa.list_(_TRANSITION_COST_TYPE),
        )

    def resolve_states(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "conv_id"):
            entries, goals, steps = zip(
                *find_min_cost_path(batch["prices"], _lookup_transition_cost)
            )
            offsets = list(accumulate((length for *_, length in steps[:-1]), initial=0))
            previous_turns = pa.concat_arrays(
                [pa.nulls(1, batch["last"].type), batch["last"][:-1]]
            )
            columns = {
                "entry": entries,
                "goal": goals,
                "offset": offsets,
                "before": previous_turns,
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in _SECTION_KEYS}, **columns}
            )

    add_package_to_worker_path(sections.sparkSession)
    last_turn = struct(
        *(element_at("turns", -1)[name].alias(name) for name in ("turn", "role"))
    ).alias("last")
    with_costs = staged(
        sections.select(
            *_SECTION_KEYS, compute_costs(_signature()).alias("prices"), last_turn
        ),
        "section-prices",
    )
    schema = "conv_id long, section long, entry string, goal string, offset long, before struct<turn:long, role:string>"
    states = map_batches(
        with_costs.repartition("conv_id").sortWithinPartitions(_SECTION_KEYS),
        resolve_states,
        schema,
    )
    return sections.join(lookup(states, "section-routes"), _SECTION_KEYS)


def _compute_transition_costs(
    signature: str, costs: EditCosts
) -> list[tuple[str, int, int, int]]:
    """Return each feasible state pair with its cost, audit rank within its entry state, and output turn count."""
    prices = []
    for entry in STATES:
        repairs = (
            (find_min_cost_repair(signature, costs, entry, goal), goal)
            for goal in (*STATES, END)
        )
        ranked = enumerate(
            sorted(
                (repair.audit, repair.cost, goal) for repair, goal in repairs if repair
            )
        )
        prices += [
            (entry + goal, cost, rank, len(audit) - audit.count("D"))
            for rank, (audit, cost, goal) in ranked
        ]
    return prices


def _lookup_transition_cost(
    prices: pa.ListScalar, entry: str, goal: str
) -> tuple | None:
    index = prices.values.field("states").index(entry + goal).as_py()
    return None if index < 0 else tuple(prices[index].as_py().values())[1:]


def _repair_sections(sections: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each section, returning its metrics (additive per conversation), ``audit`` and ``repaired`` turns."""

    @arrow_udf(
        "struct<cost: long, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"
    )
    def align(signatures: pa.Array, entries: pa.Array, goals: pa.Array) -> pa.Array:
        plans = []
        for signature, entry, goal in zip(
            signatures.to_pylist(), entries.to_pylist(), goals.to_pylist()
        ):
            cost, audit = find_min_cost_repair(signature, costs, entry, goal)
            steps = iter_repaired_turns(signature, audit, entry)
            plans.append(
                (
                    cost,
                    audit,
                    [
                        (edit, index, None if edit == "K" else ROLES[role])
                        for edit, index, role in steps
                    ],
                )
            )
        return pa.array(plans, _PLAN_TYPE)

    def apply_edit(step: Column) -> Column:
        source = get("turns", step["source"])
        role = coalesce(step["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        fields = {
            "role": role,
            "text": text,
            "edit": step["edit"],
            "source_turn": source["turn"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def get_previous_value(index: Column, field: str) -> Column:
        return when(index == 0, col("before")[field]).otherwise(
            get("turns", index - 1)[field]
        )

    def is_invalid_transition(turn: Column, index: Column) -> Column:
        initials = (
            left(role, lit(1))
            for role in (get_previous_value(index, "role"), turn["role"])
        )
        return ~concat(*initials).isin(*VALID_TRANSITIONS)

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("turns", lambda turn: turn["fault"] == fault))
            .cast("long")
            .alias(fault)
        )

    add_package_to_worker_path(sections.sparkSession)
    turn_numbers = array_distinct(
        array_compact(array_append("turns.turn", col("before.turn")))
    )
    gaps = (
        array_max(turn_numbers).cast("decimal(20,0)")
        - array_min(turn_numbers)
        + 1
        - size(turn_numbers)
    )
    return sections.withColumn("plan", align(_signature(), "entry", "goal")).select(
        *_SECTION_KEYS,
        "offset",
        coalesce(gaps, lit(0)).alias("gaps"),
        *map(count_faults, FAULTS),
        size(F.filter("turns", is_invalid_transition)).cast("long").alias("illegal"),
        "plan.cost",
        "plan.audit",
        transform("plan.steps", apply_edit).alias("repaired"),
    )


def _transcript() -> Column:
    return array_join(
        transform("repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )


def _compute_streaming_digests(sections: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its sections through one task, since SHA-256 digests cannot be merged."""

    def hash_conversations(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"].to_pylist(), batch["lines"])
        )
        for conv_id, section_rows in groupby(rows, itemgetter(0)):
            hasher, separator = hashlib.sha256(), b""
            for lines in filter(None, (lines.as_py() for _, lines in section_rows)):
                hasher.update(separator + lines)
                separator = b"\n"
            yield pa.record_batch(
                {"conv_id": [conv_id], "repaired_sha256": [hasher.hexdigest()]}
            )

    transcripts = sections.select(
        *_SECTION_KEYS, _transcript().cast("binary").alias("lines")
    )
    ordered = transcripts.repartition("conv_id").sortWithinPartitions(_SECTION_KEYS)
    return map_batches(
        ordered, hash_conversations, "conv_id long, repaired_sha256 string"
    )
