"""The command line: one subcommand per operator, each from a Parquet table to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import (
    chat,
    decontamination,
    exact_dedup,
    licenses,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
)
from tillhouse.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tillhouse.runtime import start_session


def format_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Turn conversations into marked texts with a loss mask."""
    return chat.format_chats(turns)


def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of the documents that have the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of the documents whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def drop_low_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn quality from labels, and keep the documents that score high enough."""
    model = quality.train_quality_model(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    return quality.drop_low_quality(docs, model, args.threshold)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that hold too much of a benchmark."""
    return decontamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    )


def scan_licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """List each document's licences and the paragraphs that declare them."""
    return licenses.scan_licenses(docs, licenses.train_license_model(docs))


def replace_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Put surrogates in place of names, addresses, numbers and secrets."""
    return pii.pseudonymize_pii(docs, args.key_file.read_text(encoding="utf-8").strip())


def write_shards(docs: DataFrame, args: Namespace) -> None:
    """Write equal shards that each hold the mixture of sources."""
    sharding.write_shards(docs, args.output, args.shards, args.stratum, args.seed)


def write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write bit-packed token ids with an index."""
    token_files.write_token_files(
        docs, args.output, args.tokenizer, args.end_id, args.by_word
    )


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_pieces(docs, PieceModel(args.model))


def decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Turn SentencePiece ids into texts."""
    return decode_pieces(encoded, PieceModel(args.model))


def build_parser() -> ArgumentParser:
    """The parser for all subcommands."""
    parser = ArgumentParser(
        prog="python -m tillhouse.llm",
        description="Prepare text for language model training.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Callable[[DataFrame, Namespace], DataFrame | None]) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("input", help="a Parquet table")
        command.add_argument("output", help="a new folder")
        return command

    for run in (format_chats, drop_copies, scan_licenses):
        add(run)
    for run in (encode, decode):
        add(run).add_argument(
            "--model", required=True, metavar="FILE", help="a SentencePiece BPE model"
        )
    add(decontaminate).add_argument(
        "--benchmark", required=True, metavar="PATH", help="a table of item_id and text"
    )
    add(replace_personal_data).add_argument(
        "--key-file", required=True, type=Path, help="a file with the secret key"
    )

    command = add(drop_near_copies)
    command.add_argument("--shingle-words", type=int, default=simhash.SHINGLE_SIZE)
    command.add_argument(
        "--max-distance", type=int, default=simhash.MAX_HAMMING_DISTANCE, metavar="BITS"
    )

    command = add(drop_low_quality)
    command.add_argument(
        "--labels", required=True, metavar="PATH", help="a table of doc_id and quality"
    )
    command.add_argument("--threshold", type=float, default=quality.QUALITY_THRESHOLD)

    command = add(write_shards)
    command.add_argument("--shards", type=int, required=True)
    command.add_argument("--stratum", default="source", metavar="COLUMN")
    command.add_argument("--seed", type=int, default=0)

    command = add(write_tokens)
    command.add_argument(
        "--tokenizer",
        required=True,
        metavar="FILE",
        help="a file of the tokenizers library",
    )
    command.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    command.add_argument(
        "--by-word",
        action="store_true",
        help="much faster, for tokenizers that drop white space",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(
        f"tillhouse.llm {args.command}"
    )
    result = args.run(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
