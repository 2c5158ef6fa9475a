"""Pipeline stages that clean a training corpus and encode it as token ids.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names. Rows are filtered on their text, never on their id, so a null
id, duplicate id or null text is not in itself a reason to drop a row. Texts are never truncated (see each operator
for the cost), and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import aggregate, with_columns, alias_expressions, quoted
from holdfast.llm.byte_pairs import encode_documents
from holdfast.llm.contamination import find_benchmark_matches
from holdfast.llm.jobs import RANKS_FILE, read_corpus_table
from holdfast.llm.near_duplicates import find_near_duplicates
from holdfast.llm.pieces import resolve_tokenizer_path
from holdfast.llm.repeated_passages import remove_repeated_passages
from holdfast.llm.toxicity import train_classifier
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.workspace import resolve_output_dir, stash


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents that score 0.5 or higher."""
    model = train_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < 0.5)


def _with_unique_key(docs: DataFrame) -> DataFrame:
    """Deduplicate on non-null id and text, returning each row as a ``doc`` struct with a unique ``key``.

    The key defaults to the id. When different texts share an id, all but one get a hash-based surrogate key above
    the usual id range. Only rows with duplicate ids are shuffled.
    """
    keyed_df = docs.selectExpr("bigint(doc_id) AS key", "struct(*) AS doc")
    key_counts = aggregate(keyed_df.filter("isnotnull(key)"), ["key"], n="count(*)")
    duplicate_keys = broadcast_if_small(stash(key_counts.filter("n > 1").select("key")))
    if duplicate_keys.isEmpty():
        return keyed_df
    versions = with_columns(
        keyed_df.join(duplicate_keys, "key", "left_semi"),
        version="shiftrightunsigned(xxhash64(key, doc.text), 2)",
    )
    versions = stash(versions.dropDuplicates(["key", "version"]))
    versions = versions.join(aggregate(versions, ["key"], first="min(version)"), "key")
    rekeyed_df = versions.selectExpr(
        f"if(version = first, key, version + {2**62}L)", "doc"
    )
    return keyed_df.join(duplicate_keys, "key", "left_anti").union(rekeyed_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster with 80% five-word shingle similarity. Null ids are not clustered."""
    keyed_df = _with_unique_key(docs)
    clusters = find_near_duplicates(keyed_df.selectExpr("key AS doc_id", "doc.text"))
    duplicate_keys = broadcast_if_small(
        stash(clusters.filter("NOT kept").selectExpr("doc_id AS key"))
    )
    return keyed_df.join(duplicate_keys, "key", "left_anti").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop documents that become empty as a result."""
    packed_df = docs.selectExpr(
        "doc_id",
        "text",
        f"struct({', '.join(map(quoted, docs.drop('text').columns))}) AS others",
    )
    deduped_df = remove_repeated_passages(packed_df, keep=["others"]).filter(
        "words_cut = 0 OR text != ''"
    )
    overrides = {"text": "text", "n_chars": "bigint(length(text))"}
    return deduped_df.selectExpr(
        *alias_expressions(
            {
                name: overrides.get(name, f"others.{quoted(name)}")
                for name in docs.columns
            }
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain benchmark text, using a hash of id and text as the join key."""
    row_hash = F.xxhash64(docs["doc_id"], docs["text"])
    contaminated_df = find_benchmark_matches(
        docs.select(row_hash.alias("doc_id"), "text"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    contaminated_df = broadcast_if_small(
        stash(contaminated_df.selectExpr("doc_id AS leaking"))
    )
    return docs.join(
        contaminated_df, row_hash == contaminated_df["leaking"], "left_anti"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    return with_columns(
        encode_documents(docs, resolve_tokenizer_path(RANKS_FILE)),
        n_tokens="bigint(size(ids))",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in a new directory named for its stage."""
    output_dir = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
