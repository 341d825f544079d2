"""End-to-end tests that chain the CLI subcommands. The texts and the key are synthetic."""

from __future__ import annotations

from tests.llm.support import prose
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.cli import main
from tillhouse.llm.token_files import read_token_index


def test_subcommands_chain_from_raw_documents_to_shards_and_tokens(spark, tmp_path):
    def run_cli(command: str, source: str, options: str = "") -> str:
        main(
            [command, str(tmp_path / source), str(tmp_path / command), *options.split()]
        )
        return str(tmp_path / command)

    def write_table(name: str, rows, schema: str) -> str:
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    notice = "Write to jo@mail.example.\nReleased under the MIT License."
    texts = [
        notice,
        notice,
        prose(1, 30),
        prose(1, 30).replace(" ", "  "),
        prose(2, 30),
        "$$$ ### !!! %%% " * 9,
    ]
    write_table(
        "raw",
        [(*row, "web") for row in enumerate(texts)],
        "doc_id long, text string, source string",
    )
    labels_path = write_table(
        "labels",
        [(doc_id, int(doc_id < 5)) for doc_id in range(6)],
        "doc_id long, quality int",
    )
    benchmark_path = write_table(
        "benchmark", [(1, texts[4])], "item_id long, text string"
    )
    (tmp_path / "key").write_text("a key for tests\n")

    run_cli("drop-low-quality", "raw", f"--labels {labels_path}")
    run_cli("drop-copies", "drop-low-quality")
    run_cli("drop-near-copies", "drop-copies")
    run_cli("decontaminate", "drop-near-copies", f"--benchmark {benchmark_path}")
    cleaned_path = run_cli(
        "replace-personal-data", "decontaminate", f"--key-file {tmp_path}/key"
    )
    cleaned_rows = collect_sorted_rows(
        spark.read.parquet(cleaned_path), "doc_id", "text"
    )
    assert [doc_id for doc_id, _ in cleaned_rows] == [
        1,
        2,
    ] and "jo@mail" not in cleaned_rows[0][1]

    assert collect_sorted_rows(
        spark.read.parquet(run_cli("scan-licenses", cleaned_path)), "doc_id", "licenses"
    ) == [(1, ["MIT"]), (2, [])]
    assert collect_sorted_rows(
        spark.read.parquet(run_cli("write-shards", cleaned_path, "--shards 2")),
        "shard",
        "slot",
    ) == [(0, 0), (1, 0)]
    tokens_path = run_cli(
        "write-tokens",
        cleaned_path,
        f"--tokenizer {queries.tokenizer_path(queries.WORD_TOKENIZER)} --end-id 1",
    )
    assert collect_sorted_rows(read_token_index(spark, tokens_path), "doc_id") == [
        (1,),
        (2,),
    ]
    model_option = f"--model {queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)}"
    assert (
        collect_sorted_rows(
            spark.read.parquet(
                run_cli(
                    "decode",
                    run_cli("encode", cleaned_path, model_option),
                    model_option,
                )
            )
        )
        == cleaned_rows
    )


def test_conversations_are_formatted(spark, sample, tmp_path):
    main(["format-chats", f"{sample}/conversations.parquet", str(tmp_path / "chats")])
    conv_ids_df = (
        queries.read_table(spark, sample, "conversations").select("conv_id").distinct()
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "chats")), "conv_id"
    ) == collect_sorted_rows(conv_ids_df)
