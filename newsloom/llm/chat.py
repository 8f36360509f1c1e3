"""Parse raw transcripts into canonical chat turns with a hidden Markov model.

A label such as ``User:`` does not reliably mark a turn: speakers may be labeled by name, and a turn
may quote another or contain a line like ``Note:``. Each line therefore has a hidden state: it starts
or continues a role's turn, or belongs to the preamble. The observations are the line's speaker
marker and a few formatting features. Parameters are estimated from counts over annotated
transcripts, and Viterbi decoding finds the most likely state sequence for a new transcript.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    forall,
    format_string,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from newsloom.functions.columns import let
from newsloom.llm.corpus import broadcast, unique_column_name, with_derived_columns
from newsloom.llm.ragged import list_lengths, lengths_to_offsets, to_list_array

ROLES = ("system", "user", "assistant", "tool")

# A speaker label of one or two words, as "[label]", "<label>" or "label:" with optional Markdown
# around it. It may be prefixed with a timestamp.
_LABEL_PATTERN = r"\p{L}[\p{L}\p{N}_.-]{0,19}(?: [\p{L}\p{N}]{1,12})?"
_TURN_MARKER_PATTERN = (
    r"^[ \t]*+(?:\[\d{1,2}:\d\d(?::\d\d)?\] ?)?"
    rf"(?:\[{_LABEL_PATTERN}\]:?|<{_LABEL_PATTERN}>|(?:#{{1,4}} ?|> ?)?\*{{0,2}}{_LABEL_PATTERN}\*{{0,2}}:\*{{0,2}})(?: |$)"
)

# Control tokens that delimit turns and documents.
_CONTROL_TOKEN_PATTERN = r"<\|(im_start|im_end|startoftext|endoftext)\|>"

# Cardinality of each line feature, in the order used by _extract_line_features.
_FEATURE_CARDINALITIES = (1 << 16, 1 << 10, 3, 3, 3, 16)

# State 0 precedes the first turn. Role r starts a turn in state 2r + 1 and continues it in 2r + 2.
_PREAMBLE_STATE = 0


@dataclass(frozen=True)
class TranscriptModel:
    """Transition and emission log-probabilities of the transcript HMM.

    The last row of ``transitions`` is the initial state distribution.
    """

    roles: Sequence[str]
    transitions: np.ndarray
    emissions: np.ndarray

    def likeliest_states(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on a batch of transcripts. ``features`` has one row per line."""
        scores = sum(self.emissions[values] for values in features.T)
        sorted_idx = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        starts = lengths_to_offsets(lengths)[sorted_idx]
        lengths = lengths[sorted_idx]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        backpointers = np.zeros(scores.shape, np.int8)
        scores[starts] += self.transitions[-1]
        for step in range(1, len(active_counts)):
            line_idx = starts[: active_counts[step]] + step
            path_scores = scores[line_idx - 1, :, None] + self.transitions[:-1]
            backpointers[line_idx] = path_scores.argmax(axis=1)
            scores[line_idx] += path_scores.max(axis=1)
        states = scores.argmax(axis=1).astype(np.int32)
        for step in range(len(active_counts) - 1, 0, -1):
            line_idx = starts[: active_counts[step]] + step
            states[line_idx - 1] = backpointers[line_idx, states[line_idx]]
        return states


def train_transcript_model(
    examples: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM on each transcript's ``segments``, an array of ``role`` and ``raw`` text.

    ``raw`` is a turn's original text, including its marker; segments are separated by newlines. A
    first segment with a null role is a preamble. Transcripts with any other unknown role are skipped.
    Only aggregated counts, bounded in number by the feature cardinalities, are collected to the
    driver. With no examples, all paths are equally likely and every line is decoded as preamble.
    """

    def get_segment_states(segment: Column, segment_idx: Column) -> Column:
        role_position = nullif(
            array_position(lit(list(roles)), segment["role"]), lit(0)
        )
        preamble_state = when(
            (segment_idx == 0) & segment["role"].isNull(), _PREAMBLE_STATE
        )
        return transform(
            _split_lines(segment["raw"]),
            lambda _, i: coalesce(
                2 * role_position - (i == 0).cast("int"), preamble_state
            ),
        )

    num_states = 2 * len(roles) + 1
    annotated_df = examples.select(
        flatten(transform("segments", get_segment_states)).alias("states"),
        flatten(
            transform("segments", lambda segment: _split_lines(segment["raw"]))
        ).alias("lines"),
    ).filter(forall("states", isnotnull))
    prev_states = transform(
        "states", lambda _, i: coalesce(get("states", i - 1), lit(num_states))
    )
    steps = arrays_zip("states", prev_states, _extract_line_features(col("lines")))
    # Count the previous state as an extra feature, offset past all other feature values.
    num_feature_values = sum(_FEATURE_CARDINALITIES)
    observations_df = annotated_df.select(
        inline(steps).alias("state", "before", "features")
    ).select(
        explode(
            array_append("features", (num_feature_values + col("before")).cast("int"))
        ),
        "state",
    )
    counts = np.zeros((num_feature_values + num_states + 1, num_states))
    value, state, count = (
        observations_df.groupBy(*observations_df.columns).count().toArrow().columns
    )
    counts[value.to_numpy(), state.to_numpy()] = count.to_numpy()
    return TranscriptModel(
        roles,
        _estimate_transitions(counts[num_feature_values:]),
        _estimate_emissions(counts[:num_feature_values]),
    )


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``transcript`` and add ``preamble``, ``turns`` and ``chat`` columns.

    ``preamble`` is any text before the first turn. Each turn has a ``role`` and ``content``, with
    the marker and surrounding whitespace removed. ``chat`` is the turns rendered as ChatML; pipes
    are stripped from control tokens inside a turn so they cannot inject another turn.

    Rows are parsed independently with no shuffle, so duplicate rows and other columns pass through;
    an input column with the same name as an output is replaced. A null or blank transcript has no
    turns and an empty chat. Transcripts are never truncated, and an empty input returns no rows.
    """
    model_bc = broadcast(transcripts.sparkSession, model)

    def decode_states(features: pa.ListArray) -> list[pa.Array]:
        lengths = list_lengths(features) // len(_FEATURE_CARDINALITIES)
        feature_matrix = (
            features.flatten().to_numpy().reshape(-1, len(_FEATURE_CARDINALITIES))
        )
        return [
            to_list_array(
                model_bc.value.likeliest_states(feature_matrix, lengths), lengths
            )
        ]

    states_col = unique_column_name(transcripts, "_states")
    text = col("transcript")
    lines = when(text.rlike(r"\S"), _split_lines(text)).otherwise(array())
    states = col(states_col)
    decoded_df = with_derived_columns(
        transcripts,
        [flatten(let(lines, _extract_line_features))],
        decode_states,
        f"{states_col} array<int>",
    )
    num_preamble_lines = size(F.filter(states, lambda state: state == _PREAMBLE_STATE))
    parsed_df = decoded_df.withColumns(
        {
            "preamble": _join_lines(F.slice(lines, 1, num_preamble_lines)),
            "turns": let(lines, lambda lines: _build_turns(lines, states, model.roles)),
        }
    )
    return parsed_df.drop(states_col).withColumn("chat", render_chat(col("turns")))


def render_chat(turns: Column) -> Column:
    """Render an array of ``role`` and ``content`` structs as ChatML."""

    def render_turn(turn: Column) -> Column:
        sanitized_content = regexp_replace(
            turn["content"], _CONTROL_TOKEN_PATTERN, "<$1>"
        )
        return format_string(
            "<|im_start|>%s\n%s<|im_end|>\n", turn["role"], sanitized_content
        )

    return array_join(transform(turns, render_turn), "")


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), r"\r?\n")


def _join_lines(lines: Column) -> Column:
    return btrim(array_join(lines, "\n"), lit(" \t\n"))


def _extract_line_features(lines: Column) -> Column:
    """Return each line's feature values, offset into one index space shared by all features."""

    def get_marker_style(marker: Column) -> Column:
        return regexp_replace(marker, r"[\p{L}\p{N}_. -]", "")

    def featurize_line(i: Column, marker: Column, last_style: Column) -> Column:
        line = trim(lines[i])
        prev_line = trim(get(lines, i - 1))
        features = [
            xxhash64(lower(regexp_extract(marker, r"\p{L}+", 0))),
            xxhash64(get_marker_style(marker)),
            when(marker == "", 0)
            .when(get_marker_style(marker) == last_style, 1)
            .otherwise(2),
            when(prev_line == "", 0).when(prev_line.endswith(":"), 1).otherwise(2),
            when(line.endswith("?"), 0).when(line.endswith(":"), 1).otherwise(2),
            least(floor(log2(length(line) + 1)), lit(15)),
        ]
        feature_specs = zip(
            features,
            _FEATURE_CARDINALITIES,
            lengths_to_offsets(_FEATURE_CARDINALITIES).tolist(),
        )
        return array(
            *[
                (pmod(value, n) + offset).cast("int")
                for value, n, offset in feature_specs
            ]
        )

    def featurize_lines(markers: Column) -> Column:
        return let(
            get_marker_style(try_element_at(array_remove(markers, ""), lit(-1))),
            lambda last_style: transform(
                markers, lambda m, i: featurize_line(i, m, last_style)
            ),
        )

    return let(
        transform(lines, lambda line: regexp_extract(line, _TURN_MARKER_PATTERN, 0)),
        featurize_lines,
    )


def _build_turns(lines: Column, states: Column, roles: Sequence[str]) -> Column:
    def build_turn(start: Column, end: Column) -> Column:
        # Use indices: inside a lambda, slice would copy all lines of the transcript for each turn.
        line_idx = sequence(start, coalesce(end, size(lines)) - 1)
        first_line = regexp_replace(lines[start], _TURN_MARKER_PATTERN, "")
        content_lines = transform(
            line_idx, lambda i: when(i > start, lines[i]).otherwise(first_line)
        )
        role = lit(list(roles))[shiftright(states[start], 1)]
        return struct(role.alias("role"), _join_lines(content_lines).alias("content"))

    turn_starts = array_compact(
        transform(states, lambda state, i: when(state % 2 == 1, i))
    )
    return let(
        turn_starts,
        lambda starts: transform(
            starts, lambda start, i: build_turn(start, get(starts, i + 1))
        ),
    )


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed transition log-probabilities.

    A turn can start after any state, only the current turn can continue, and the preamble must
    precede all turns.
    """
    prev_state, next_state = np.indices(counts.shape)
    is_start = (prev_state == _PREAMBLE_STATE) | (prev_state == len(counts) - 1)
    is_continuation = (prev_state > _PREAMBLE_STATE) & (
        (next_state == prev_state) | (next_state == prev_state + 1)
    )
    is_allowed = (
        (next_state % 2 == 1)
        | is_continuation
        | (is_start & (next_state == _PREAMBLE_STATE))
    )
    smoothed_counts = (counts + 0.1) * is_allowed
    probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full(counts.shape, -np.inf), where=is_allowed)


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate emission log-probabilities, smoothed towards each value's marginal frequency.

    Unseen values score the same in every state, so they do not affect decoding.
    """
    lines_per_state = counts.sum(axis=0) / len(_FEATURE_CARDINALITIES)
    marginal_probs = counts.sum(axis=1, keepdims=True) / max(lines_per_state.sum(), 1)
    probs = (counts + marginal_probs) / (lines_per_state + 1)
    return np.log(probs, out=np.zeros(counts.shape), where=probs > 0)
