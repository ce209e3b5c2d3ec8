"""Segment words into pieces with a relational lattice, using only DataFrame operations.

A word's substrings up to the maximum piece length are exploded and joined to the piece table. The matches
are the edges of its lattice. They are regrouped by word and sorted by end position, and the Viterbi recurrence
is folded over them with ``aggregate``: an edge becomes the *best edge* at its end position if the best path
through it beats the previous best there. The last best edge at each position is that position's back pointer.

For a unigram model, a path's cost is the sum of its pieces' negated scores. BPE scores are only merge
priorities, and summing them would produce different ids than the model was trained on. For BPE, the better
path is the one that makes the earlier merge where two paths differ, which reproduces the BPE algorithm.

The fold keeps only the best edges that a piece can still extend, and moves older back pointers to a separate
buffer. This bounds the work per position, so words can be of any length.
"""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    expr,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sojourn.llm.piece_model import PieceModel

# The piece table is broadcast, so its size must be bounded. Published models have a quarter of this at most.
MAX_PIECES = 1 << 20
MAX_PIECE_LENGTH = 255

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# An edge packs its end position, length and symbol into one integer. The last two form its *code*, which has
# eight hex digits. A symbol is either a piece id or ``MAX_PIECES`` plus an unknown character's code point.
_SYMBOL_BITS, _CODE_BITS = 24, 32

# A piece's last *merge* is also packed: its rank in the high bits, its edge minus its left part's in the low bits.
_MERGE_RANK_SHIFT = 40

# Characters per chunk when extracting substrings, and edges processed before the fold prunes its state.
_CHUNK_LENGTH = 64
_EDGES_PER_BATCH = 256


class _UnigramPathScorer:
    """Tracks each best edge with the cost of the best path through it. Ties go to the longer last piece."""

    def __init__(self, model: PieceModel):
        self.pieces = list(model.pieces)
        costs = {piece_id: -score for piece_id, score in model.pieces.values()}
        self._costs = _table(
            (costs.get(piece_id, 0.0) for piece_id in range(len(model.surfaces))),
            "double",
        )
        self._unknown_cost = max(costs.values()) + UNKNOWN_PENALTY
        self.no_leaders = array().cast("array<struct<edge long, cost double>>")

    def edge_of(self, entry: Column) -> Column:
        return entry["edge"]

    def relaxed(self, best_edges: Column, edge: Column) -> Column:
        incoming = F.filter(
            best_edges,
            lambda entry: _edge_end(entry.edge) == _edge_end(edge) - _edge_length(edge),
        )
        edge_cost = coalesce(
            get(self._costs, _edge_symbol(edge)), lit(self._unknown_cost)
        )
        candidate = struct(
            edge.alias("edge"),
            (zeroifnull(array_min(incoming["cost"])) + edge_cost).alias("cost"),
        )
        best_cost = element_at(best_edges, -1)["cost"]
        return concat(
            best_edges,
            F.filter(
                array(candidate),
                lambda x: (_edge_length(edge) == 1) | (x.cost <= best_cost),
            ),
        )


class _BpePathScorer:
    """Tracks best edges without costs, since paths can be compared by the first merge in which they differ.

    A piece is always merged from the same left and right parts, and the best edges at a position are the pieces
    that BPE forms there, in order. An edge therefore supersedes its right part as the best edge if its left part
    has also been a best edge, and its merge ranks before the competing merge that would absorb that left part
    into the next best edge at its position.
    """

    def __init__(self, model: PieceModel):
        merges_by_piece = {
            text: merges
            for text in model.pieces
            if (merges := model.merges(text)) is not None
        }
        self.pieces = list(merges_by_piece)
        self.no_leaders = array().cast("array<long>")

        # A piece is ranked by its lowest-priority merge. Ties go to the leftmost merge, so positions are relative
        # to the end of the shared part: this piece's left part, or its right part when it is the competitor.
        left_deltas = {}
        sort_keys = {}
        competing_keys = {}
        for text, merges in merges_by_piece.items():
            if merges:
                (score, _, split), piece_id = merges[-1], model.pieces[text][0]
                max_cost, position = max(
                    (-merge_score, start) for merge_score, start, _ in merges
                )
                left_deltas[piece_id] = (
                    (len(text) - split << _CODE_BITS)
                    + _pack_piece_code(model, text)
                    - _pack_piece_code(model, text[:split])
                )
                sort_keys[piece_id] = max_cost, position - split, -score
                competing_keys[piece_id] = max_cost, position - len(text), -score
        ranks = {
            key: rank
            for rank, key in enumerate(
                sorted({*sort_keys.values(), *competing_keys.values()})
            )
        }
        ids = range(len(model.surfaces))
        self._merges = _table(
            (
                (
                    ranks[sort_keys[i]] << _MERGE_RANK_SHIFT | left_deltas[i]
                    if i in sort_keys
                    else 0
                )
                for i in ids
            ),
            "long",
        )
        self._rival_turns = _table(
            (ranks[competing_keys[i]] if i in sort_keys else 0 for i in ids), "int"
        )

    def edge_of(self, entry: Column) -> Column:
        return entry

    def relaxed(self, best_edges: Column, edge: Column) -> Column:
        def merge_applies(merge: Column) -> Column:
            def precedes_competitor(left_position: Column) -> Column:
                competitor = best_edges[left_position]
                has_priority = (
                    shiftright(merge, _MERGE_RANK_SHIFT)
                    < self._rival_turns[_edge_symbol(competitor)]
                )
                return (left_position > 0) & (
                    (_edge_length(competitor) == 1) | has_priority
                )

            left_delta = merge.bitwiseAND((1 << _MERGE_RANK_SHIFT) - 1)
            right_is_best = _edge_length(element_at(best_edges, -1)) == _edge_end(
                left_delta
            )
            return right_is_best & exists(
                array(array_position(best_edges, edge - left_delta)),
                precedes_competitor,
            )

        is_new_best = (_edge_length(edge) == 1) | exists(
            array(self._merges[_edge_symbol(edge)]), merge_applies
        )
        return when(is_new_best, array_append(best_edges, edge)).otherwise(best_edges)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` of each normalised ``word``. Rows must be distinct. Empty or null words get no ids.

    No shuffle is needed if the input is already partitioned by a subset of its other columns.
    """
    max_length = max(map(len, model.pieces))
    if len(model.surfaces) > MAX_PIECES or max_length > MAX_PIECE_LENGTH:
        raise ValueError(
            f"A model may have {MAX_PIECES} pieces of {MAX_PIECE_LENGTH} characters at most."
        )
    scorer = _BpePathScorer(model) if model.is_bpe else _UnigramPathScorer(model)
    piece_table = pa.table(
        {
            "piece": scorer.pieces,
            "piece_id": [model.pieces[text][0] for text in scorer.pieces],
        }
    )
    lattices = _build_lattices(
        words, broadcast(words.sparkSession.createDataFrame(piece_table)), max_length
    )

    # Backtrack from the last position: each regex match consumes one back pointer per character of its piece.
    skip_pattern = "|".join(
        f"{size:02X}.{{{8 * size - 2}}}" for size in range(1, max_length + 1)
    )
    hex_symbols = regexp_extract_all(
        _compute_back_pointers(scorer, max_length),
        lit(f"(?=..(.{{6}}))(?:{skip_pattern})"),
        1,
    )
    symbols = transform(
        reverse(hex_symbols), lambda digits: conv(digits, 16, 10).cast("int")
    )
    ids = flatten(transform(symbols, lambda symbol: _ids(symbol, model)))
    empty_ids = array().cast("array<int>")
    return lattices.select(
        *words.columns, when(col("word") != "", ids).otherwise(empty_ids).alias("ids")
    )


def _build_lattices(words: DataFrame, pieces: DataFrame, max_length: int) -> DataFrame:
    """Return ``words`` with a sorted array of lattice ``edges`` for each word.

    No step may process a whole word once per edge. Edges are therefore grouped by a 128-bit hash, and only the
    first carries the word. It is aggregated with ``collect_list`` because ``max`` or ``first`` would copy it
    for every row.
    """
    chunks = lit(
        rf"(?s)(?=(.{{0,{_CHUNK_LENGTH + max_length - 1}}}))(?:.{{1,{_CHUNK_LENGTH}}}|\A\z)"
    )
    chunks = regexp_extract_all(coalesce("word", lit("")), chunks, 1)
    hash_cols = [
        xxhash64(lit(seed), isnull("word"), "word").alias(f"half_{seed}")
        for seed in (0, 1)
    ]
    end = f"bigint(lap) * {_CHUNK_LENGTH} + start + size"
    symbol = f"coalesce(piece_id, {MAX_PIECES} + ascii(piece))"
    edge = expr(
        f"shiftleft({end}, {_CODE_BITS}) + shiftleft(bigint(size), {_SYMBOL_BITS}) + {symbol}"
    )
    # Use ``inline`` because codegen defers evaluating a plain column, which would rehash the whole word per edge.
    return (
        words.select("*", inline(array(struct(*hash_cols))))
        .select("*", posexplode(chunks).alias("lap", "stretch"))
        .withColumns(
            {
                "word": expr("if(lap = 0, word, NULL)"),
                "characters": expr("greatest(length(stretch), 1)"),
            }
        )
        .withColumn(
            "start",
            expr(f"explode(sequence(0, least(characters, {_CHUNK_LENGTH}) - 1))"),
        )
        .withColumn(
            "size",
            expr(f"explode(sequence(1, least(characters - start, {max_length})))"),
        )
        .withColumn("piece", expr("substring(stretch, start + 1, size)"))
        .join(pieces, "piece", "left")
        .filter("piece_id IS NOT NULL OR size = 1")
        .withColumns({"edge": edge, "word": expr("if(start + size = 1, word, NULL)")})
        .groupBy("half_0", "half_1", *words.drop("word").columns)
        .agg(
            get(collect_list("word"), 0).alias("word"),
            sort_array(collect_list("edge")).alias("edges"),
        )
    )


def _compute_back_pointers(
    scorer: _UnigramPathScorer | _BpePathScorer, max_length: int
) -> Column:
    """Fold over a row's ``edges`` and concatenate the hex code of each position's best edge, last position first."""
    edges = col("edges")

    def encode_pointers(best_edges: Column, max_end: Column) -> Column:
        def is_final(edge: Column, index: Column) -> Column:
            next_length = coalesce(
                _edge_length(scorer.edge_of(get(best_edges, index + 1))), lit(1)
            )
            return (_edge_end(edge) <= max_end) & (next_length == 1)

        final_edges = reverse(F.filter(scorer.edge_of(best_edges), is_final))
        return array_join(
            transform(final_edges, lambda edge: substring(F.hex(edge), -8, 8)), ""
        )

    def process_batch(state: Column, start: Column) -> Column:
        cutoff = _edge_end(edges[start]) - max_length - 1
        active_edges = F.filter(
            state.leaders, lambda entry: _edge_end(scorer.edge_of(entry)) > cutoff
        )
        batch = transform(
            sequence(start, least(start + _EDGES_PER_BATCH, F.size(edges)) - 1),
            lambda i: edges[i],
        )
        # ``aggregate`` copies its state at every step, but not the binary values in it.
        finalized = array_prepend(
            state.aside, encode_pointers(state.leaders, cutoff).cast("binary")
        )
        return struct(
            aggregate(batch, active_edges, scorer.relaxed).alias("leaders"),
            finalized.alias("aside"),
        )

    def finish(state: Column) -> Column:
        remaining = encode_pointers(state.leaders, _edge_end(element_at(edges, -1)))
        return array_join(
            array_prepend(state.aside.cast("array<string>"), remaining), ""
        )

    initial_state = struct(
        scorer.no_leaders.alias("leaders"), array().cast("array<binary>").alias("aside")
    )
    return aggregate(
        sequence(lit(0), F.size(edges) - 1, lit(_EDGES_PER_BATCH)),
        initial_state,
        process_batch,
        finish,
    )


def _edge_end(edge: Column) -> Column:
    return shiftright(edge, _CODE_BITS)


def _edge_length(edge: Column) -> Column:
    return shiftright(edge, _SYMBOL_BITS).bitwiseAND(MAX_PIECE_LENGTH)


def _edge_symbol(edge: Column) -> Column:
    return edge.bitwiseAND((1 << _SYMBOL_BITS) - 1)


def _pack_piece_code(model: PieceModel, text: str) -> int:
    return len(text) << _SYMBOL_BITS | (
        model.pieces[text][0] if text in model.pieces else MAX_PIECES + ord(text)
    )


def _table(values: Iterable[float], sql_type: str) -> Column:
    return F.split(lit(",".join(map(repr, values))), ",").cast(f"array<{sql_type}>")


def _ids(symbol: Column, model: PieceModel) -> Column:
    """Return a symbol's piece id as an array. Unknown characters use UTF-8 byte fallback or the unknown id."""
    ids = when(symbol < MAX_PIECES, array(symbol))
    if not model.byte_ids:
        return ids.otherwise(array(lit(model.unknown_id)))
    code_point = symbol - MAX_PIECES

    def encode_utf8(prefix: int, num_trailing: int) -> Column:
        trailing = [
            shiftright(code_point, 6 * i).bitwiseAND(0x3F) + 0x80
            for i in reversed(range(num_trailing))
        ]
        return array(shiftright(code_point, 6 * num_trailing) + prefix, *trailing)

    # The minimum code point and leading-byte prefix of two-, three- and four-byte UTF-8 sequences.
    cases = [
        (0x80, encode_utf8(0xC0, 1)),
        (0x800, encode_utf8(0xE0, 2)),
        (0x10000, encode_utf8(0xF0, 3)),
    ]
    utf8 = reduce(
        lambda acc, case: when(code_point >= case[0], case[1]).otherwise(acc),
        cases,
        array(code_point),
    )
    byte_ids = _table(model.byte_ids, "int")
    return ids.otherwise(transform(utf8, lambda byte: byte_ids[byte]))
