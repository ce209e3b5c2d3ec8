"""Repair conversation structure with minimum-cost edits and report the faults found.

Rows are sorted once and split into shards, which handles arbitrary skew in conversation size. A *piece* is the
rows of one conversation within one shard, and its ``edit_lattice`` is searched in the task that holds its texts.
A piece at a shard boundary may belong to a longer conversation, so it first emits its minimum cost for each pair
of states. The same search, over a lattice with one layer per piece, then determines its start and end states.
The resulting edits match a single search over the whole conversation, regardless of shard size.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby, islice, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    right,
    rpad,
    rtrim,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn.llm.edit_lattice import (
    DELETE,
    EXPECTED_TRANSITIONS,
    EMPTY,
    FAULT_NAMES,
    INSERT,
    KEEP,
    STATES,
    Edge,
    EditCosts,
    find_min_cost_path,
)
from sojourn.llm.shards import SHARD_BYTES, Sharding, sort_by_row_id
from sojourn.llm.turns import normalize_messages, turn_order
from sojourn.operators.scaling import prepare_for_skew_join
from sojourn.scratch import workspace, written
from sojourn.tasks import BATCH_MAX_ROWS, flat_map

# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_WHITE_SPACE = " \t\n\v\f\r"
_TRANSITION_SCHEMA = "first_row long, first_state int, last_state int, cost long, rank int, edits long, turns long"
_BOUNDARY_SCHEMA = "first_row long, first_state int, last_state int, is_last boolean, edits_before long, turns_before long"
_DEFAULT_BOUNDARY = {
    "first_state": EMPTY,
    "last_state": EMPTY,
    "is_last": True,
    "edits_before": 0,
    "turns_before": 0,
}
_EDIT_SCHEMA = (
    "step long, edit string, cost long, fault string, new_turn long, new_role string"
)
_REPORT_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def plan_repairs(
    df: DataFrame, costs: EditCosts = EditCosts(), shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    A row's ``fault`` is the first that applies: ``blank`` (only whitespace), ``duplicate`` (same role and text as
    an earlier row) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always
    deleted. Cost ties are broken by the ASCII order of the sequence of edit codes.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``, and are processed in ``turn_order``. Null roles
    and texts are treated as empty, rows with a null id form one conversation, and repeated rows are duplicates.
    Texts are read in full. Other columns are ignored regardless of name. Empty input returns no rows.

    Returns:
        One row per edit, with ``conv_id``, a zero-based ``step``, ``cost`` and ``edit``: K, R, D or I for keep,
        rerole, delete or insert. ``turn``, ``role``, ``text`` and ``fault`` describe the source row and are null
        for insertions. ``new_turn`` and ``new_role`` are null for deletions.
    """
    messages = normalize_messages(df, col("turn").cast("long")).withColumn(
        "fault", _classify_text_fault()
    )
    sharding = Sharding.measure(df, shard_bytes)
    sharded_df = sharding.store_sorted(messages, ["conv_id", *turn_order()])
    with workspace(df.sparkSession) as scratch:
        pieces = scratch.written(_pieces(sharded_df))
        # Pieces are small but CPU-intensive to search, so use the same parallelism as for the full texts.
        boundaries = _resolve_shard_boundaries(
            pieces.where("is_at_border").repartition(sharding.tasks(df), "shard"), costs
        )
        resolved_pieces = written(
            pieces.drop("conv_id")
            .join(boundaries.hint("shuffle_hash"), "first_row", "left")
            .fillna(_DEFAULT_BOUNDARY)
        )

    texts = sharded_df.select("shard", "row_id", "conv_id", "turn", "role", "text")
    edit_schema = StructType.fromDDL(_EDIT_SCHEMA)
    plan_edits = partial(_plan_shard_edits, costs, to_arrow_schema(edit_schema))
    cogrouped = texts.groupBy("shard").cogroup(resolved_pieces.groupBy("shard"))
    schema = StructType(
        [*texts.drop("shard", "row_id").schema.toNullable(), *edit_schema]
    )
    return cogrouped.applyInArrow(
        lambda shard, shard_pieces: plan_edits(shard, shard_pieces), schema
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from ``plan_repairs``, returning ``conv_id``, a zero-based ``turn``, ``role`` and ``text``."""
    retained_df = edits.where(col("edit") != DELETE)
    return retained_df.selectExpr(
        "conv_id", "new_turn AS turn", "new_role AS role", "coalesce(text, '') AS text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits from ``plan_repairs`` per ``conv_id``.

    Reports the ``gaps`` in turn numbers, the row count for each fault, the ``illegal`` role transitions, the
    edits' ``cost`` and ``audit`` string, and ``repaired_sha256``, the digest of the repaired ``role:text``
    lines. The digest can't be partially aggregated, so each conversation is streamed through a single task,
    which buffers only its audit string.
    """
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(_REPORT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps = (
            step
            for batch in batches
            for step in zip(*(column.to_pylist() for column in batch.columns))
        )
        reports = (
            (conv_id, *_summarize_edits(conv_steps))
            for conv_id, conv_steps in groupby(steps, lambda step: step[0])
        )
        while chunk := list(islice(reports, BATCH_MAX_ROWS)):
            yield from _rows_to_table(chunk, arrow_schema).to_batches()

    sorted_edits = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    columns = "conv_id", "edit", "cost", "turn", "role", "fault", "new_role", "text"
    return sorted_edits.select(*columns).mapInArrow(summarize_partition, schema)


def _classify_text_fault() -> Column:
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    return (
        when(last_char.isin(".", "!", "?"), "-")
        .when(last_char == "", "b")
        .otherwise("t")
    )


def _pieces(df: DataFrame) -> DataFrame:
    """Return each piece's ``shard``, ``conv_id`` and ``first_row``, with the role and fault initials of its rows."""
    duplicates = df.groupBy("content").agg(
        F.min("row_id").alias("original"), count("*").alias("rows")
    )
    duplicates = prepare_for_skew_join(duplicates.where("rows > 1"), "content").hint(
        "merge"
    )
    row_metadata = df.select(
        "shard",
        "row_id",
        "conv_id",
        "content",
        "fault",
        rpad("role", 1, " ").alias("initial"),
    )
    row_initials = expr(
        "struct(row_id, initial || if(row_id > original AND fault != 'b', 'd', fault) AS initials)"
    )
    initials = array_join(sort_array(collect_list(row_initials))["initials"], "")
    pieces = (
        row_metadata.join(duplicates, "content", "left")
        .repartition("shard")
        .groupBy("shard", "conv_id")
    )
    pieces = pieces.agg(F.min("row_id").alias("first_row"), initials.alias("initials"))
    shard_bounds = [
        agg_func("first_row").over(Window.partitionBy("shard"))
        for agg_func in (F.min, F.max)
    ]
    return pieces.withColumn("is_at_border", col("first_row").isin(*shard_bounds))


def _resolve_shard_boundaries(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute a ``_BOUNDARY_SCHEMA`` row for each piece at a shard boundary.

    All other pieces are complete conversations and use ``_DEFAULT_BOUNDARY``.
    """
    boundary_pieces = pieces.select("conv_id", "first_row", "initials")
    boundary_schema = to_arrow_schema(StructType.fromDDL(_BOUNDARY_SCHEMA))

    def generate_transitions(
        conv_id: object, first_row: int, initials: str
    ) -> Iterator[tuple]:
        """Yield a piece's minimum-cost transition for each feasible pair of states.

        Every audit string ends with the piece's last row, so none is a prefix of another and they can be
        compared by rank.
        """
        layers = _build_lattice_layers(costs, initials)
        paths = [
            (path, *state_pair)
            for state_pair in product(STATES, STATES)
            if (path := find_min_cost_path(layers, *state_pair))
        ]
        for rank, (path, *state_pair) in enumerate(
            sorted(paths, key=lambda entry: [edge.label for edge in entry[0]])
        ):
            num_turns = sum(edge.label != DELETE for edge in path)
            yield conv_id, first_row, *state_pair, sum(
                edge.cost for edge in path
            ), rank, len(path), num_turns

    def select_transitions(conversation: pa.Table) -> pa.Table:
        rows_by_piece = groupby(
            conversation.sort_by("first_row").to_pylist(), lambda row: row["first_row"]
        )
        layers = [
            {
                Edge(
                    row["first_state"], row["last_state"], row["cost"], chr(row["rank"])
                ): row
                for row in piece_rows
            }
            for _, piece_rows in rows_by_piece
        ]
        boundaries, num_edits, num_turns = [], 0, 0
        for layer, edge in zip(
            layers, find_min_cost_path([*map(list, layers), costs.end_layer()])
        ):
            boundaries.append(
                (
                    layer[edge]["first_row"],
                    edge.state,
                    edge.next_state,
                    layer is layers[-1],
                    num_edits,
                    num_turns,
                )
            )
            num_edits = num_edits + layer[edge]["edits"]
            num_turns = num_turns + layer[edge]["turns"]
        return _rows_to_table(boundaries, boundary_schema)

    transitions = flat_map(
        boundary_pieces,
        generate_transitions,
        f"conv_id {boundary_pieces.dtypes[0][1]}, {_TRANSITION_SCHEMA}",
    )
    return transitions.groupBy("conv_id").applyInArrow(
        select_transitions, _BOUNDARY_SCHEMA
    )


def _plan_shard_edits(
    costs: EditCosts, schema: pa.Schema, shard: pa.Table, pieces: pa.Table
) -> pa.Table:
    @cache
    def find_piece_path(
        initials: str, first_state: int, last_state: int, is_last: bool
    ) -> list[Edge]:
        if is_last:
            return find_min_cost_path(
                [*_build_lattice_layers(costs, initials), costs.end_layer()],
                first_state,
            )[:-1]
        return find_min_cost_path(
            _build_lattice_layers(costs, initials), first_state, last_state
        )

    shard = sort_by_row_id(shard)
    indexed_roles = enumerate(shard["role"].to_pylist())
    edits = []
    source_indices = []
    first_rows = []
    first_row = 0
    for piece in pieces.sort_by("first_row").to_pylist():
        faults = iter(piece["initials"][1::2])
        new_turn = piece["turns_before"]
        path = find_piece_path(
            *(
                piece[name]
                for name in ("initials", "first_state", "last_state", "is_last")
            )
        )
        for step, edge in enumerate(path, start=piece["edits_before"]):
            row_index, role, fault = (
                (None,) * 3
                if edge.label == INSERT
                else (*next(indexed_roles), FAULT_NAMES[next(faults)])
            )
            new_role = (
                role if edge.label == KEEP else EXPECTED_TRANSITIONS[edge.state][0]
            )
            new_values = (None, None) if edge.label == DELETE else (new_turn, new_role)
            new_turn += edge.label != DELETE
            edits.append((step, edge.label, edge.cost, fault, *new_values))
            source_indices.append(row_index)
        first_rows += [first_row] * len(path)
        first_row += len(piece["initials"]) // 2

    source_columns = {
        name: shard[name].take(pa.array(source_indices, pa.int64()))
        for name in ("turn", "role", "text")
    }
    edit_columns = dict(zip(schema.names, _rows_to_table(edits, schema).columns))
    return pa.table(
        {"conv_id": shard["conv_id"].take(first_rows), **source_columns, **edit_columns}
    )


def _build_lattice_layers(costs: EditCosts, initials: str) -> list[list[Edge]]:
    role_fault_pairs = list(zip(initials[::2], initials[1::2]))
    layers = {pair: costs.row_layer(*pair) for pair in set(role_fault_pairs)}
    return [layers[pair] for pair in role_fault_pairs]


def _summarize_edits(steps: Iterator[tuple]) -> tuple:
    """Aggregate one conversation's edits into a ``_REPORT_SCHEMA`` row."""
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    prev_turn = prev_role = None
    for _, edit, cost, turn, role, fault, new_role, text in steps:
        audit.append(ord(edit))
        counts["cost"] += cost
        if edit != DELETE:
            digest.update(f"{separator}{new_role}:{text or ''}".encode())
            separator = "\n"
        if edit != INSERT:
            counts[fault] += 1
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            counts["illegal"] += (
                prev_role is not None
                and (prev_role[:1], role[:1]) not in VALID_ROLE_TRANSITIONS
            )
            prev_turn, prev_role = turn, role
    metrics = (
        counts[name]
        for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    )
    return *metrics, audit.decode(), digest.hexdigest()


def _rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([list(column) for column in zip(*rows)], schema=schema)
