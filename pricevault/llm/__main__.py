"""Apply one corpus operator to a Parquet table, and write its whole output."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricevault.llm.chat import format_conversations
from pricevault.llm.decontamination import Benchmark, drop_contaminated
from pricevault.llm.jaccard import Similarity, drop_near_duplicates
from pricevault.llm.lengths import length_histogram
from pricevault.llm.packing import SEQUENCE_TOKENS, pack_documents
from pricevault.llm.paragraphs import remove_similar_paragraphs
from pricevault.llm.quality import fit_weights, filter_by_quality, trusted_ids
from pricevault.llm.repeats import MIN_BYTES, RepeatIndex
from pricevault.llm.reply_trees import ReplyTrees
from pricevault.llm.secret_scan import redact_secrets
from pricevault.llm.token_files import write_tokens
from pricevault.llm.tokens import Vocabulary
from pricevault.session import build_session


def _chat(rows: DataFrame, args: Namespace) -> DataFrame:
    """Format the best branches of reply trees, or a table of turns, with loss masks."""
    trees = (
        ReplyTrees.of_messages(rows)
        if "parent_id" in rows.columns
        else ReplyTrees.of_turns(rows)
    )
    return format_conversations(trees, args.branches)


def _lengths(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the documents of each encoded length."""
    return length_histogram(docs, Vocabulary(args.tokenizer, args.end_id))


def _near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, Similarity(args.percent))


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    return drop_contaminated(
        docs, Benchmark(docs.sparkSession.read.parquet(args.benchmark), args.fields)
    )


def _redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return redact_secrets(docs)


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return filter_by_quality(
        docs,
        fit_weights(docs, trusted_ids(docs.sparkSession.read.parquet(args.labels))),
    )


def _tokens(docs: DataFrame, args: Namespace) -> None:
    """Write binary token files."""
    write_tokens(docs, Vocabulary(args.tokenizer, args.end_id), args.output)


def _repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove exactly repeated substrings, or list them with all their occurrences."""
    index = RepeatIndex(docs, args.min_bytes)
    return index.groups() if args.groups else index.deduplicated()


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents into sequences of one length."""
    return pack_documents(docs, Vocabulary(args.tokenizer, args.end_id), args.capacity)


def _paragraphs(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove nearly repeated paragraphs and pasted passages."""
    return remove_similar_paragraphs(docs, Similarity(args.percent))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pricevault.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, encodes: bool = False) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        arguments.set_defaults(run=run)
        arguments.add_argument("input", help="a Parquet file or folder")
        arguments.add_argument("output", help="a new folder")
        if encodes:
            arguments.add_argument(
                "--tokenizer",
                required=True,
                help="a JSON file of the tokenizers library",
            )
            arguments.add_argument(
                "--end-id", type=int, help="the id to put after each document"
            )
        return arguments.add_argument

    command(_chat)("--branches", type=int, default=1)
    command(_lengths, encodes=True)
    command(_near_copies)("--percent", type=int, default=Similarity.percent)
    add = command(_decontaminate)
    add(
        "--benchmark",
        required=True,
        help="a Parquet table with item_id and the text fields",
    )
    add("--fields", nargs="+", default=Benchmark.fields)
    command(_redact)
    command(_quality)(
        "--labels", required=True, help="a Parquet table of doc_id, quality and toxic"
    )
    command(_tokens, encodes=True)
    add = command(_repeats)
    add("--min-bytes", type=int, default=MIN_BYTES)
    add("--groups", action="store_true")
    command(_pack, encodes=True)("--capacity", type=int, default=SEQUENCE_TOKENS)
    command(_paragraphs)("--percent", type=int, default=Similarity.percent)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.run(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
