"""Test reply trees against a pure Python traversal, and chat formatting round trips. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from closebook.llm.chat import ChatTemplate, format_reply_trees
from closebook.llm.reply_trees import LARGE_TREE_THRESHOLD, best_branches, link_turns
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import bag, create_dataframe, get_physical_plan

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_branches_match_python_traversal(spark):
    rng = random.Random(0)
    parents = {0: None} | {
        message_id: rng.randrange(max(message_id - 6, 0), message_id)
        for message_id in range(1, 60)
    }
    scores = {message_id: rng.randrange(3) for message_id in parents}
    paths = [[leaf] for leaf in set(parents) - set(parents.values())]
    for path in paths:
        while parents[path[0]] is not None:
            path.insert(0, parents[path[0]])
    paths.sort(
        key=lambda path: (
            -Fraction(sum(map(scores.get, path)), len(path)),
            -len(path),
            path[-1],
        )
    )

    rows = [
        (
            tree_id,
            message_id,
            parents[message_id],
            "user",
            str(message_id),
            scores[message_id],
        )
        for tree_id in (1, None)
        for message_id in parents
    ]
    branches_df = best_branches(
        create_dataframe(spark, MESSAGES_SCHEMA, rows), per_tree=3
    )
    turns = [
        (rank, turn, str(message_id))
        for rank, path in enumerate(paths[:3], 1)
        for turn, message_id in enumerate(path)
    ]
    expected = Counter((tree_id, *turn) for tree_id in (1, None) for turn in turns)
    assert bag(branches_df, "tree_id", "branch", "turn", "text") == expected


def test_best_branches_handle_orphans_cycles_duplicates_and_ties(spark):
    rows = [
        *[
            (1, 1, 99, "user", "orphan", None),
            (1, 3, 1, "bot", "late", None),
            (1, 2, 1, "bot", "early", float("nan")),
        ],
        *[
            (2, 1, 2, "user", "loop", 9.0),
            (2, 2, 1, "bot", "loop", 9.0),
            (2, 3, 2, "user", "tail", 9.0),
        ],
        *[
            (3, 1, None, "user", "worse", 1.0),
            (3, 1, None, "user", "better", 2.0),
            (3, None, 1, "bot", "no id", 9.0),
        ],
    ]
    branches_df = best_branches(
        with_clashing_columns(
            create_dataframe(spark, MESSAGES_SCHEMA, rows),
            "node",
            "leaf",
            "branch",
            "turn",
        )
    )
    assert bag(branches_df, "tree_id", "turn", "text") == Counter(
        [(1, 0, "orphan"), (1, 1, "early"), (3, 0, "better")]
    )


def test_large_tree_with_duplicates_yields_same_paths_as_small_tree(any_session):
    def make_tree(tree_id, width):
        replies = [
            (tree_id, reply_id, 0, "bot", f"reply {reply_id}", -reply_id)
            for reply_id in range(1, width)
        ]
        return [*[(tree_id, 0, None, "user", "question", 0)] * width, *replies]

    branches_df = best_branches(
        create_dataframe(
            any_session,
            MESSAGES_SCHEMA,
            make_tree(None, LARGE_TREE_THRESHOLD) + make_tree(1, 3),
        ),
        per_tree=2,
    )
    turns = [
        (1, 0, "question"),
        (1, 1, "reply 1"),
        (2, 0, "question"),
        (2, 1, "reply 2"),
    ]
    expected = Counter((tree_id, *turn) for tree_id in (None, 1) for turn in turns)
    assert bag(branches_df, "tree_id", "branch", "turn", "text") == expected


def test_link_turns_preserves_order_for_any_numbering(spark):
    numberings = [
        [0, 1, 2],
        [7, 8, 9],
        [0, 2, 5],
        [0, 0, 2],
        [0, 1, None],
        [-(1 << 63), 0, (1 << 63) - 1],
    ]
    rows = [
        (tree_id, turn, "user", "abc"[i])
        for tree_id, turns in enumerate(numberings)
        for i, turn in enumerate(turns)
    ]
    branches_df = best_branches(
        link_turns(create_dataframe(spark, TURNS_SCHEMA, rows[::-1]))
    )
    expected = Counter(
        (tree_id, *turn)
        for tree_id in range(len(numberings))
        for turn in enumerate("abc")
    )
    assert bag(branches_df, "tree_id", "turn", "text") == expected


def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        "</s>",
        "</s>\n",
        "<|",
        "|>\n",
        "[INST]",
        "[/INST]",
        "&#60;",
        "&#38;",
        *"&#<|>a😀\ufeff",
    ]
    roles = ["user", "assistant", "assistant", None, "<", ">|>\n"]
    texts = ["".join(rng.choices(fragments, k=i % 6)) for i in range(300)]
    rows = [
        (rng.randrange(60), rng.choice([None, *range(8)]), rng.choice(roles), content)
        for content in texts
    ]
    rows += [
        rows[5],
        (None, 0, "assistant", None),
        (None, 1, "assistant", generate_text(0, 100_000)),
    ]
    formatted_df = format_reply_trees(
        link_turns(
            with_clashing_columns(
                create_dataframe(spark, TURNS_SCHEMA, rows), "message_id", "score"
            )
        )
    )
    text_col = F.col("formatted")
    mask_col = F.col("loss_mask")
    parsed_cols = template.read_turns(text_col), template.read_masked(
        text_col, mask_col
    )
    conversations = formatted_df.select("tree_id", *parsed_cols, text_col).collect()

    assert len(conversations) == len(
        {row[0] for row in rows}
    ) and "Python" not in get_physical_plan(formatted_df)
    for tree_id, turns, masked_texts, formatted_text in conversations:
        expected_turns = sorted(
            (turn is None, turn, role or "", content or "")
            for conv_id, turn, role, content in rows
            if conv_id == tree_id
        )
        assert [tuple(turn) for turn in turns] == [row[2:] for row in expected_turns]
        assert masked_texts == [
            content for *_, role, content in expected_turns if role == "assistant"
        ]
        assert (
            formatted_text.count("</s>")
            == formatted_text.count("<|")
            == len(expected_turns)
            and "[INST]" not in formatted_text
        )


def test_custom_template_and_empty_input(spark):
    template = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=())
    turns_df = create_dataframe(
        spark, TURNS_SCHEMA, [(1, 0, "assistant", "a<|im_end|>")]
    )
    (row,) = format_reply_trees(link_turns(turns_df), template).collect()
    assert row.formatted == "<|im_start|>assistant<|im_sep|>a&#60;|im_end|><|im_end|>"
    assert [row.formatted[start:end] for start, end in row.loss_mask] == [
        "a&#60;|im_end|>"
    ]
    assert format_reply_trees(create_dataframe(spark, MESSAGES_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("marker", ["\n", "###", "1>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=marker)
