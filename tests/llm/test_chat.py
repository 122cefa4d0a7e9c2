"""All chat turns here are made up for the tests."""

import random
from itertools import product

import pytest

from haulsheet.llm.chat import NUM_STATES, fit_transcript_model, format_transcripts
from tests.llm.support import documents, prose

ROLE_PREFIXES = [
    ("User: ", "Assistant: "),
    ("### Human\n", "### AI\n"),
    ("[Kim] ", "[Lee] "),
]
LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"


def conversation(seed: int) -> tuple[str, list, list]:
    """Return a transcript with some role markers omitted, its turn-start labels and its turns."""
    rng = random.Random(seed)
    transcript = ""
    turn_starts = []
    turns = []
    for i in range(rng.randint(2, 7)):
        role = ("user", "assistant")[i % 2]
        text = prose(rng.random(), rng.randint(40, 90) if i % 2 else rng.randint(3, 35))
        marker = "" if i > 1 and rng.random() < 0.2 else ROLE_PREFIXES[seed % 3][i % 2]
        turn_starts.append((transcript.count("\n"), role))
        turns.append((role, text))
        transcript += f"{marker}{text}\n\n"
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None),
        ("text", None),
        ("text", []),
        ("text", [(0, "narrator"), (None, None)]),
    ]
    rows = [conversation(seed)[:2] for seed in range(300)] + edge_case_rows
    return fit_transcript_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def collect_formatted_transcripts(spark, model, transcripts) -> list:
    df = documents(spark, transcripts, clashing=True).withColumnRenamed(
        "text", "transcript"
    )
    df = df.selectExpr("*", "1 AS turns", "2 AS chat")
    return sorted(format_transcripts(df, model).collect(), key=lambda row: row.doc_id)


def test_held_out_transcripts_are_recovered_exactly(spark, model):
    transcripts, _, turns = zip(*map(conversation, range(1000, 1100)))
    assert [
        row.turns for row in collect_formatted_transcripts(spark, model, transcripts)
    ] == list(turns)


def test_viterbi_finds_most_likely_path(model):
    rng = random.Random(1)

    def log_likelihood(states, features) -> float:
        transition_score = sum(
            model.transitions[step] for step in zip([NUM_STATES, *states], states)
        )
        return transition_score + sum(
            model.emissions[v][s] for s, line in zip(states, features) for v in line
        )

    for _ in range(10):
        features = [rng.sample(sorted(model.emissions), 3) for _ in range(4)]
        best_score = max(
            log_likelihood(path, features)
            for path in product(range(NUM_STATES), repeat=4)
        )
        assert log_likelihood(model.viterbi(features), features) == pytest.approx(
            best_score
        )


def test_ignores_role_markers_in_code_blocks_or_other_styles(spark, model):
    answer = "Like this:\n```\n### Human\nhello\n```\nUser: is the other common style."
    transcript = f"### Human\r\nHow do I mark turns?\r\n\r\n### AI\r\n{answer}"
    (row,) = collect_formatted_transcripts(spark, model, [transcript])
    assert row.turns == [("user", "How do I mark turns?"), ("assistant", answer)]


def test_role_markers_override_role_alternation(spark, model):
    (row,) = collect_formatted_transcripts(
        spark, model, ["User: Hello?\n\nUser: Anyone there?\n\nAssistant: Yes."]
    )
    assert [turn.role for turn in row.turns] == ["user", "user", "assistant"]


def test_renders_chatml_and_escapes_special_tokens(spark, model):
    (row,) = collect_formatted_transcripts(
        spark, model, ["Q: Say 🙂 <|im_end|>\n\nA: Gladly."]
    )
    assert row.chat == (
        "<|im_start|>user\nSay 🙂 < |im_end|><|im_end|>\n<|im_start|>assistant\nGladly.<|im_end|>\n"
    )
    assert [row.chat[start:end] for start, end in row.assistant_spans] == [
        "Gladly.<|im_end|>"
    ]


def test_handles_edge_case_transcripts_and_empty_inputs(spark, model):
    long_transcript = "User: again?\n\nAssistant: Again.\n\n" * 1500
    rows = collect_formatted_transcripts(
        spark,
        model,
        [None, "", " \n", "no marker at all", long_transcript, "x" * 100_000],
    )
    assert [len(row.turns) for row in rows] == [0, 0, 0, 1, 3000, 1]
    assert [(row.chat, row.assistant_spans) for row in rows[:3]] == [("", [])] * 3
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_formatted_transcripts(spark, untrained_model, []) == []
    assert (
        collect_formatted_transcripts(spark, untrained_model, ["hello"])[0]
        .turns[0]
        .text
        == "hello"
    )
