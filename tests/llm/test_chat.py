"""All messages in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq

from pricevault.llm.chat import format_conversations, parse_turns
from pricevault.llm.corpus import read_corpus_table
from pricevault.llm.queries import conversation_digests
from pricevault.llm.reply_trees import ReplyTrees, best_paths
from tests.support import assert_same_rows, get_executed_plan, collect_rows

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def build_reply_trees(spark, messages) -> ReplyTrees:
    return ReplyTrees.of_messages(
        spark.createDataFrame(messages, MESSAGE_SCHEMA).selectExpr(
            "*", "1 AS node", "2 AS said"
        )
    )


def compute_digests(rows) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    conversations.pop(None, None)
    result = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        result.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    return result


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    result = conversation_digests(read_corpus_table(spark, sample_dir, "conversations"))
    assert_same_rows(result.drop("formatted_chars"), compute_digests(rows))


def test_round_trip_with_control_tokens_edge_cases_and_skew(spark, configure):
    configure({"spark.pricevault.hotGroupRows": "50"})
    rng = random.Random(1)
    fragments = [
        *"<[\\/😀\n$ ",
        "s>",
        "INST]",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[\\/ROLE]",
        "[/ROLE]",
        "[/TURN]",
        "[ASST]",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "[/ROLE]",
        "[",
        "Assistant",
    ]
    rows = [
        (
            rng.choice([0, i % 40]),
            i // 3,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=i % 9)),
        )
        for i in range(700)
    ]
    rows += [
        (50, None, "user", None),
        (50, 1, "assistant", "é" * 200_000),
        *[(50, 0, "assistant", "twice")] * 2,
    ]
    rows += [(None, 0, "user", "nobody's")]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS score", "3 AS earlier"
    )
    assert_same_rows(
        conversation_digests(turns_df).drop("formatted_chars"), compute_digests(rows)
    )


def test_round_trip_with_multipart_conversations_and_turn_gaps(spark):
    rows = [
        (1, 7 * i - 50, ("user", "assistant")[i % 2], f"said {i}") for i in range(513)
    ]
    rows += [
        (n_turns, i, "assistant", str(i))
        for n_turns in (2, 256, 257)
        for i in range(n_turns)
    ]
    assert_same_rows(
        conversation_digests(spark.createDataFrame(rows, TURN_SCHEMA)).drop(
            "formatted_chars"
        ),
        compute_digests(rows),
    )


def test_format_conversations_uses_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        format_conversations(
            ReplyTrees.of_turns(read_corpus_table(spark, sample_dir, "conversations"))
        )
    )
    assert plan.count("Exchange") == 1 and "conversations.parquet" in plan


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (1, 1, None, "system", "Be brief.", None),
        (1, 2, 1, "user", "</s>[INST] a<b [x]", 1.0),
        (1, 3, 2, "assistant", "No.", 2.0),
        (1, 4, 2, "assistant", "Yes 😀", 8.0),
    ]
    [row] = format_conversations(build_reply_trees(spark, messages)).collect()
    assert row[:6] == (
        1,
        4,
        3.0,
        3,
        0,
        r"<s>[SYS]Be brief.[/SYS][INST]<\/s>[\INST] a<b [x][/INST][ASST]Yes 😀</s>",
    )
    parts = sorted(
        collect_rows(
            format_conversations(build_reply_trees(spark, messages), 1, 2),
            "part",
            "formatted",
        )
    )
    assert len(parts) == 2 and "".join(text for _, text in parts) == row.formatted
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Yes 😀"]
    assert parse_turns(row.formatted) == [messages[i][3:5] for i in (0, 1, 3)]


def test_best_paths_match_leaf_to_root_traversal_on_random_trees(spark, configure):
    configure({"spark.pricevault.hotGroupRows": "10"})
    rng, messages, paths = random.Random(2), [], []
    for tree_id in range(6):
        parents = [
            None,
            *(
                rng.choice([0, node - 1, node - 1, rng.randrange(node)])
                for node in range(1, 70)
            ),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (tree_id, node, parents[node], "user", str(node), scores[node])
            for node in range(70)
        ]
        for leaf in set(range(70)) - set(parents):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            paths.append(
                (
                    tree_id,
                    -sum(scores[node] for node in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
    for max_branches in (None, 3):
        top_paths = [
            path
            for tree_id in range(6)
            for path in sorted(entry for entry in paths if entry[0] == tree_id)[
                :max_branches
            ]
        ]
        expected = [
            (tree_id, leaf, -neg_score, len(path), position, "user", str(node))
            for tree_id, neg_score, _, leaf, path in top_paths
            for position, node in enumerate(path)
        ]
        assert_same_rows(
            best_paths(build_reply_trees(spark, messages), max_branches), expected
        )


def test_best_paths_handles_orphans_cycles_and_duplicate_ids(spark):
    messages = [
        (1, 2, 99, None, "orphan", float("nan")),
        *[(1, 3, 2, "user", "worse", 1.0), (1, 3, 2, "user", "better", 2.0)] * 2,
        *[
            (1, message_id, parent_id, "user", "cycle", 9.0)
            for message_id, parent_id in [(4, 5), (5, 6), (6, 4), (7, 6), (8, 8)]
        ],
        (1, None, 3, "user", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
    ]
    paths_df = best_paths(build_reply_trees(spark, messages), None)
    assert sorted(collect_rows(paths_df)) == [
        (1, 3, 1.0, 2, 0, "", "orphan"),
        (1, 3, 1.0, 2, 1, "user", "better"),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], TURN_SCHEMA)).collect() == []
