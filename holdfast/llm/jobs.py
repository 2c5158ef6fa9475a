"""Job entry points for the corpus operators. Each takes a session and a data directory and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import with_columns, is_in, literal
from holdfast.llm.boilerplate import extract_main_text
from holdfast.llm.byte_pairs import encode_documents
from holdfast.llm.contamination import flag_contaminated
from holdfast.llm.context_tree import score_documents
from holdfast.llm.conversation_repair import repair_conversations
from holdfast.llm.digests import joined_sha256
from holdfast.llm.minhash import MinHash
from holdfast.llm.near_duplicates import find_near_duplicates
from holdfast.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from holdfast.llm.pieces import resolve_tokenizer_path
from holdfast.llm.prefix_trie import prefix_trie
from holdfast.llm.repeated_passages import remove_repeated_passages
from holdfast.llm.sharding import shard_documents
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.toxicity import train_classifier
from holdfast.sources.readers import require_path, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Ids that differ only in this many low bits are concatenated into the same chunk of a list.
ID_PIECE_BITS = 14


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels``, ``benchmark`` or ``conversations`` without enforcing a schema."""
    return spark.read.parquet(require_path(spark, table_path(data_dir, table_name)))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether a document is in ``fold``. Any tool can reproduce it: CRC-32 of the id string, modulo ``num_folds``."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by context-tree weighting and by a unigram baseline, holding a seventh out of training."""
    return score_documents(read_corpus_table(spark, data_dir), held_out=in_fold(2, 7))


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts in the same shard.

    Balancing by bytes gives no guarantees about a later run with more shards, so ``grown_shard`` is null.
    """
    return shard_documents(read_corpus_table(spark, data_dir), num_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, and read back each document's offset and token id checksum."""
    token_files_dir = write_token_files(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        out_dir,
    )
    tokens_df = read_token_files(spark, token_files_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a fifth of the labels out of training."""
    docs_df = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_classifier(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = docs_df.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return with_columns(scored_df, predicted="int(score >= 0.5)")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign every document to a near-duplicate group, and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir), MinHash(threshold))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of fifty or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark text."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and of the decoded bytes."""
    docs_df = read_corpus_table(spark, data_dir)
    ranks_path = resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    return encode_documents(docs_df, ranks_path, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest for the high-confidence kinds."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    high_confidence_spans = f"filter(spans, span -> {is_in('span.kind', kinds)})"
    return find_personal_data(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = {literal(kind)}))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(high_confidence_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def _with_digest(
    df: DataFrame, digests_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add each row's digest as ``output_col``. Unmatched rows get the digest of the empty string."""
    joined_df = df.join(digests_df.hint("merge"), join_key, "left")
    return joined_df.selectExpr(
        *df.columns, f"coalesce(sha256, sha2('', 256)) AS {output_col}"
    )


def trie_summary(
    turns_df: DataFrame, conversations_df: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes, each with the SHA-256 of the sorted, comma-joined conversation ids ending there."""
    nodes_df, members_df = prefix_trie(turns_df, conversations_df)
    ids_df = with_columns(
        members_df,
        piece=f"shiftright(conv_id, {ID_PIECE_BITS})",
        number="conv_id",
        line="string(conv_id)",
    )
    # Most nodes are non-terminal. Give each a unique join key to avoid skew on null.
    nodes_df = with_columns(
        nodes_df, ending="coalesce(ending, struct(conv_id AS high, -1 - depth AS low))"
    )
    return _with_digest(
        nodes_df, joined_sha256(ids_df, "ending", "piece", ","), "ending", "ends_sha256"
    ).drop("ending")


def repair_summary(
    turns_df: DataFrame, conversations_df: DataFrame | None = None
) -> DataFrame:
    """Return the repair report, with the SHA-256 of each repaired conversation serialized as ``role:text`` lines."""
    report_df, repaired_df = repair_conversations(turns_df, conversations_df)
    lines_df = with_columns(repaired_df, number="turn", line="concat(role, ':', text)")
    return _with_digest(
        report_df,
        joined_sha256(lines_df, "conv_id", "segment", "\n", "whole"),
        "conv_id",
        "repaired_sha256",
    )
