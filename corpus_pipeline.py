"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.llm.decontamination import find_contamination
from pollwright.llm.language import identify_languages, train_language_model
from pollwright.llm.line_dedup import remove_repeated_lines
from pollwright.llm.near_dedup import drop_near_duplicates
from pollwright.llm.packing import assemble_sequences, pack_documents
from pollwright.llm.queries import read_table
from pollwright.workspace import materialize_with_cleanup

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one language learned from the input labels.

    Drops texts that are null, contain no letters or use an unknown script. A null ``lang`` is
    filled with the prediction. If no rows are labelled, all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    filtered_df = identify_languages(_pack_input_columns(docs), model).where(
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return _unpack_input_columns(filtered_df, lang="coalesce(given.lang, lang_pred)")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Updates ``n_chars`` for modified texts. Texts that were already null or blank are unchanged.
    """
    deduped_df = remove_repeated_lines(_pack_input_columns(docs))
    filtered_df = deduped_df.where(r"n_removed = 0 OR text RLIKE '\\S'")
    return _unpack_input_columns(
        filtered_df,
        text="text",
        n_chars="if(n_removed > 0, length(text), given.n_chars)",
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table; null and empty texts are kept.

    The entire document is dropped because a paraphrased answer often appears near the match.
    """
    flagged_df = find_contamination(
        _pack_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_input_columns(flagged_df.where("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences that each reflect the corpus's source distribution.

    Returns one row per sequence (see ``assemble_sequences``), with two bytes per token id. Null
    text is treated as empty.
    """
    return assemble_sequences(pack_documents(docs, narrow_ids=True))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid collisions with columns an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))


def _unpack_input_columns(df: DataFrame, **overrides: str) -> DataFrame:
    input_struct = F.col("given")
    for name, expr in overrides.items():
        input_struct = input_struct.withField(name, F.expr(expr))
    return df.select(input_struct.alias("given")).select("given.*")
