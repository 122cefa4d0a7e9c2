"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

Speaker markers come in many styles and may be missing or quoted inside a turn, so lines cannot be
classified independently. A hidden Markov model uses two states per role, one to start a turn and
one to continue it. Each line emits a few features, and Viterbi decoding finds the most likely
state sequence.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from haulsheet.llm.batches import map_text_bytes

# Aliases for each role in speaker markers.
ROLE_NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "response",
        "a",
    ),
}
ROLES = tuple(ROLE_NAMES)

# State 2r starts a turn of role r and state 2r + 1 continues it. An additional initial state
# precedes the first line.
NUM_STATES = 2 * len(ROLES)

# Probability mass reserved for events unseen in training. Line length and ending are smoothed the
# most, so a speaker marker outweighs both these features and an unusual role order.
SMOOTHING_WEIGHTS = {
    "speaker": 0.001,
    "after": 0.02,
    "after_gap": 0.02,
    "length": 0.2,
    "ending": 0.2,
}

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_NAME = r"([^\W\d_][\w .'-]{0,29}?)"
_MARKER_STYLES = (
    rf"#{{1,4}} {_SPEAKER_NAME}(?::|$)",
    rf"\*\*{_SPEAKER_NAME}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_NAME}\]:?",
    rf"<\|?{_SPEAKER_NAME}\|?>",
    rf"{_SPEAKER_NAME}:(?!\S)",
)
_MARKER = re.compile(rf"(?:\[[\d:]+\] )?(?:{'|'.join(_MARKER_STYLES)}) ?")
_ROLE_BY_NAME = {name: role for role, names in ROLE_NAMES.items() for name in names}


@dataclass(frozen=True)
class TranscriptModel:
    """Transition and emission log-probabilities of the hidden Markov model."""

    transitions: np.ndarray
    emissions: dict[str, np.ndarray]

    def viterbi(self, features: list[list[str]]) -> list[int]:
        """Return the most likely state sequence, with one state per line.

        Unseen feature values are ignored. Ties resolve to the lowest state index.
        """
        scores = np.append(np.full(NUM_STATES, -np.inf), 0)
        backpointers = []
        for line_features in features:
            path_scores = scores[:, None] + self.transitions[: len(scores)]
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + sum(
                self.emissions.get(value, 0) for value in line_features
            )
        states = [int(scores.argmax())]
        for prev_states in reversed(backpointers):
            states.append(int(prev_states[states[-1]]))
        return states[-2::-1]


def _split_lines(transcript: bytes) -> list[str]:
    return [
        line.removesuffix("\r")
        for line in transcript.decode(errors="replace").split("\n")
    ]


def _find_speaker_markers(lines: list[str]) -> Iterator[re.Match | None]:
    """Match a candidate speaker marker at the start of each line outside fenced code blocks."""
    fences = [i for i, line in enumerate(lines) if line.count("```") % 2]
    fenced_lines = {
        i
        for start, end in zip(fences[::2], fences[1::2])
        for i in range(start + 1, end + 1)
    }
    return (
        None if i in fenced_lines else _MARKER.match(line)
        for i, line in enumerate(lines)
    )


def _extract_line_features(lines: list[str]) -> list[tuple[int, int, list[str]]]:
    """Return the line index, marker length and features of each non-blank line.

    Only markers in the transcript's dominant style are recognized. Speaker names that match no
    known role are numbered in order of appearance.
    """
    markers = list(_find_speaker_markers(lines))
    style_scores = Counter()
    for marker in filter(None, markers):
        style_scores[marker.lastindex] += 1 + 3 * (
            marker[marker.lastindex].lower() in _ROLE_BY_NAME
        )
    style = max(style_scores, key=style_scores.get, default=None)
    unknown_speakers = {}
    observations = []
    for i, (line, marker) in enumerate(zip(lines, markers)):
        speaker, marker_len = "none", 0
        if marker and marker.lastindex == style:
            name = marker[style].lower()
            marker_len = marker.end()
            speaker = _ROLE_BY_NAME.get(name) or unknown_speakers.setdefault(
                name, min(len(unknown_speakers), 2)
            )
        if content := line.strip():
            features = [
                f"speaker={speaker}",
                f"after_gap={i == 0 or not lines[i - 1].strip()}",
                f"length={min(len(content).bit_length(), 11)}",
                f"ending={content[-1] if content[-1] in '.?!:' else 'other'}",
            ]
            observations.append((i, marker_len, features))
    return observations


def _smoothed_log_probs(
    counts: np.ndarray, prior: np.ndarray, smoothing: float
) -> np.ndarray:
    """Convert each row of counts to smoothed log-probabilities. All-zero rows use the prior."""
    prior = prior / prior.sum(axis=-1, keepdims=True)
    probs = (counts + prior) / (counts.sum(axis=1, keepdims=True) + 1)
    with np.errstate(divide="ignore"):
        return np.log((1 - smoothing) * probs + smoothing * prior)


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit the model from state and feature counts over ``transcript`` and ``openings``.

    ``openings`` is an ordered ``array<struct<line: int, role: string>>`` giving the zero-based
    start line of each turn. Lines in turns with an unknown role are excluded. Features have low
    cardinality, so only a few hundred counts are collected to the driver regardless of input size.
    """
    observations = map_text_bytes(
        lambda: lambda transcript: _extract_line_features(_split_lines(transcript)),
        col("transcript"),
        "array<struct<line: int, skip: int, features: array<string>>>",
    )

    def get_state(observation: Column) -> Column:
        turn = try_element_at(
            F.filter("openings", lambda o: o.line <= observation.line), lit(-1)
        )
        role_index = nullif(array_position(lit(list(ROLES)), turn.role), lit(0)) - 1
        return 2 * role_index + (turn.line < observation.line).cast("int")

    counts = (
        labelled.select("openings", observations.alias("lines"))
        .select("lines", transform("lines", get_state).alias("states"))
        .select("states", posexplode_outer("lines.features").alias("at", "features"))
        .selectExpr(
            "states[at] AS state",
            f"explode(array_append(features, 'after=' || if(at = 0, {NUM_STATES}, states[at - 1])))",
        )
        .dropna()
        .groupBy("col", "state")
        .count()
    )
    count_tables = {
        "after": {f"after={n}": np.zeros(NUM_STATES) for n in range(NUM_STATES + 1)}
    }
    for value, state, count in sorted(counts.collect()):
        table = count_tables.setdefault(value.partition("=")[0], {})
        table.setdefault(value, np.zeros(NUM_STATES))[state] = count
    transition_counts = np.array(list(count_tables.pop("after").values()))
    prev_state, next_state = np.indices(transition_counts.shape)
    is_allowed = (next_state % 2 == 0) | (prev_state // 2 == next_state // 2)
    transitions = _smoothed_log_probs(
        transition_counts, is_allowed, SMOOTHING_WEIGHTS["after"]
    )
    emissions = {}
    for feature, table in count_tables.items():
        value_counts = np.array(list(table.values())).T
        emissions.update(
            zip(
                table,
                _smoothed_log_probs(
                    value_counts, value_counts.sum(axis=0), SMOOTHING_WEIGHTS[feature]
                ).T,
            )
        )
    return TranscriptModel(transitions, emissions)


def _parse_turns(model: TranscriptModel, transcript: bytes) -> list[tuple[str, str]]:
    lines = _split_lines(transcript)
    observations = _extract_line_features(lines)
    states = model.viterbi([features for _, _, features in observations])
    starts = [
        (i, marker_len, s // 2)
        for (i, marker_len, _), s in zip(observations, states)
        if s % 2 == 0
    ]
    ends = [i for i, _, _ in starts[1:]] + [len(lines)]
    return [
        (ROLES[role_index], "\n".join(lines[start:end])[marker_len:].strip())
        for (start, marker_len, role_index), end in zip(starts, ends)
    ]


def parse_transcript(transcript: Column, model: TranscriptModel) -> Column:
    """Parse turns as ``array<struct<role, text>>``, stripping markers and outer whitespace."""
    turns_schema = "array<struct<role: string, text: string>>"
    return map_text_bytes(
        lambda: partial(_parse_turns, model), transcript, turns_schema
    )


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML with training spans, returning ``struct<text, assistant_spans>``.

    Each span covers an assistant's text and its end token. Offsets are in code points, with an
    exclusive end. ChatML tokens inside the text are escaped with a space to prevent turn injection.
    """

    def format_turn(turn: Column) -> Column:
        escaped_text = regexp_replace(turn.text, r"<\|(?=im_(?:start|end)\|>)", "< |")
        return struct(
            concat_ws("", lit(TURN_START), turn.role, lit("\n")).alias("head"),
            concat_ws("", escaped_text, lit(TURN_END)).alias("body"),
            (turn.role == "assistant").alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(turn.head)
        end = start + length(turn.body)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.trained, extended_spans).otherwise(acc.spans)
        return struct((end + 1).alias("length"), spans.alias("spans"))

    formatted_turns = transform(turns, format_turn)
    initial_acc = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    texts = transform(
        formatted_turns, lambda turn: concat(turn.head, turn.body, lit("\n"))
    )
    return struct(
        concat_ws("", texts).alias("text"),
        aggregate(formatted_turns, initial_acc, accumulate_spans).spans.alias(
            "assistant_spans"
        ),
    )


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add ``turns``, ``chat`` and ``assistant_spans`` columns derived from ``transcript``.

    A null or blank transcript produces no turns and an empty chat. Otherwise, each non-blank line
    belongs to exactly one turn. Rows are parsed without a shuffle.
    """
    rendered = render_turns(col("turns"))
    parsed = transcripts.withColumn("turns", parse_transcript(col("transcript"), model))
    return parsed.withColumns(
        {"chat": rendered.text, "assistant_spans": rendered.assistant_spans}
    )
