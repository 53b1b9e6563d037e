"""Predefined queries that run each operator on a data directory, called as ``(spark, data_dir)``.

Results cover every row, with digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.llm.decontamination import find_contamination
from pollwright.llm.language import identify_languages, train_language_model
from pollwright.llm.line_dedup import remove_repeated_lines
from pollwright.llm.near_dedup import find_near_duplicates
from pollwright.llm.packing import pack_documents
from pollwright.llm.quality import apply_quality_rules
from pollwright.llm.secret_scan import BASE_RULES, scan_for_secrets
from pollwright.llm.sharding import assign_shards, read_shards, write_shards
from pollwright.llm.substring_dedup import remove_repeated_substrings
from pollwright.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_warc, write_warc
from pollwright.workspace import new_folder_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(spans)) AS n_spans",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "bigint(size(languages)) AS n_languages",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules to every document and report its basic text measures."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=measures
    ).selectExpr(
        "doc_id",
        *measures,
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first; report removal counts and remaining text."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_removed", "bigint(size(runs)) AS n_runs", "text"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity=0.85
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and hash the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, each with the corpus's source distribution."""
    return pack_documents(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Find secrets in every document, scanning only texts not yet recorded in ``ledger``."""
    documents = read_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return scan_for_secrets(
        documents, ledger or new_folder_path(spark, "ledger")
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the records back."""
    output_dir = output or new_folder_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).selectExpr(
        f"bigint(headers['{PAGE_ID}']) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"bigint(headers['{REFERS_TO_PAGE_ID}']) AS refers_to",
        "url",
    )


def sharding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shuffle all documents into eight shards, write them out, then read the rows back.

    Shard row counts differ by at most one.
    """
    output_dir = output or new_folder_path(spark, "shards")
    sharded = assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    write_shards(sharded, output_dir)
    return read_shards(spark, output_dir, sharded.schema).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
