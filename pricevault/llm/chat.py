"""Format the top-ranked paths of reply trees as training conversations with a loss mask.

The chat template is ``<s>`` followed by the conversation's turns::

    [SYS]text[/SYS]   [INST]text[/INST]   [ASST]text</s>   [ROLE]any other role[/ROLE]text[/TURN]

A marker inside a message or role is escaped by inserting a backslash after its first character.
Markers that already have backslashes there get one more, so escaping is always reversible and no
message can close its own turn or open another. All other text is left unchanged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.reply_trees import ReplyTrees, paths_by_tree_size
from pricevault.llm.spans import running_sums
from pricevault.llm.tasks import make_batch_builder
from pricevault.operators.rows import union_all

TURNS_PER_PART = 256

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[ASST]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

# Matches the first character of a marker, escaped or not. The regex behaves the same in Java and Python.
_MARKER_START_PATTERN = r"(<(?=\\*/?s>)|\[(?=\\*/?(?:SYS|INST|ASST|ROLE|TURN)\]))"
_MARKER_PATTERN = re.compile(r"(</?s>|\[/?(?:SYS|INST|ASST|ROLE|TURN)\])")
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    trees: ReplyTrees,
    max_branches: int | None = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to each selected path and compute its loss mask.

    Returns ``tree_id``, ``leaf_id``, ``score``, ``n_turns``, ``part``, ``formatted``, ``loss_spans``
    and ``n_parts``. A conversation is normally one row with ``part`` 0. Conversations longer than
    ``turns_per_part`` turns are split across rows so that no task holds one entirely in memory.
    The loss mask is a list of half-open code point ranges into the row's ``formatted`` text, one for
    the content of each assistant turn.

    See ``best_paths`` for path selection and ``ReplyTrees`` for how malformed rows are handled.
    Empty input yields no rows.
    """
    return union_all(
        _format_paths(paths_df, turns_per_part)
        for paths_df in paths_by_tree_size(trees, max_branches)
    )


def _format_paths(paths_df: DataFrame, turns_per_part: int) -> DataFrame:
    role = F.col("role")
    text = _escape_markers(F.col("text"))
    prefix = F.concat(
        F.lit(FALLBACK_ROLE_MARKERS[0]),
        _escape_markers(role),
        F.lit(FALLBACK_ROLE_MARKERS[1]),
    )
    suffix = F.lit(FALLBACK_ROLE_MARKERS[2])
    for role_name, (start_marker, end_marker) in ROLE_MARKERS.items():
        prefix = F.when(role == role_name, start_marker).otherwise(prefix)
        suffix = F.when(role == role_name, end_marker).otherwise(suffix)
    turn = F.struct(
        "position",
        F.concat(prefix, text, suffix).alias("marked"),
        F.when(role == TRAINED_ROLE, F.length(text)).alias("trained"),
        F.length(suffix).alias("closing"),
    )
    part = F.expr(f"position div {turns_per_part} AS part")
    grouped_turns = paths_df.groupBy("tree_id", "leaf_id", "score", "n_turns", part)
    parts_df = grouped_turns.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    bos_prefix = F.when(F.col("part") == 0, BOS_TOKEN).otherwise("")

    def build_loss_span(turn: Column, cumulative_length: Column) -> Column:
        end = F.length(bos_prefix) + cumulative_length - turn["closing"]
        return F.struct((end - turn["trained"]).alias("start"), end.alias("end"))

    spans = F.zip_with(
        "turns", running_sums(F.transform("turns.marked", F.length)), build_loss_span
    )
    formatted = F.concat(bos_prefix, F.array_join("turns.marked", ""))
    loss_spans = F.filter(spans, lambda span: span["start"].isNotNull())
    n_parts = F.expr(f"(n_turns - 1) div {turns_per_part} + 1")
    return parts_df.withColumns(
        {"formatted": formatted, "loss_spans": loss_spans, "n_parts": n_parts}
    ).drop("turns")


def compute_round_trip_digests(conversations_df: DataFrame) -> DataFrame:
    """Compute digests per ``tree_id`` and ``leaf_id`` using only the formatted text and its loss mask.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the mask. Only multi-part conversations are
    shuffled, so that their parts can be hashed incrementally in order.
    """
    key_cols = ["tree_id", "leaf_id"]
    schema = ", ".join(
        [
            *(" ".join(column) for column in conversations_df.select(key_cols).dtypes),
            _DIGEST_SCHEMA,
        ]
    )
    build_batch = make_batch_builder(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*key_cols),
        )
        for rows in batched(
            (
                dict(zip(key_cols, key)) | _compute_digests(parts)
                for key, parts in groups
            ),
            10_000,
        ):
            yield build_batch({name: [row[name] for row in rows] for name in rows[0]})

    multipart_df = (
        conversations_df.filter("n_parts > 1")
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "part")
    )
    return union_all(
        df.mapInArrow(digest_partition, schema)
        for df in (conversations_df.filter("n_parts = 1"), multipart_df)
    )


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    counts = Counter()
    for part in parts:
        text, turns = part["formatted"], parse_turns(part["formatted"])
        loss_text = "".join(
            unescape_markers(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        counts.update(
            n_turns=len(turns), loss_chars=len(loss_text), formatted_chars=len(text)
        )
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, unescaped text) pair per turn."""
    role_by_marker = {
        start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
    }
    segments = _MARKER_PATTERN.split(formatted)
    turns = []
    for preceding_text, marker, text in zip(
        segments[::2], segments[1::2], segments[2::2]
    ):
        if marker in role_by_marker:
            turns.append((role_by_marker[marker], unescape_markers(text)))
        elif marker == FALLBACK_ROLE_MARKERS[1]:
            turns.append((unescape_markers(preceding_text), unescape_markers(text)))
    return turns


def unescape_markers(text: str) -> str:
    return re.sub(_MARKER_START_PATTERN + r"\\", r"\1", text)


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, _MARKER_START_PATTERN, r"$1\\")
