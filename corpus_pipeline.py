"""From raw documents to token ids: filter, deduplicate, redact, mix and encode a corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns documents; the last returns token ids.  Null
texts count as empty.  Rows that repeat are documents of their own up to the
near-duplicates stage, which leaves one of each group.  Columns of any name beside
doc_id, text, lang and source pass through, and an empty table stays empty.
"""

from pyspark.sql import DataFrame, SparkSession

from cimeter.llm import byte_bpe, mixing, personal_data, quality, simhash
from cimeter.llm.storage import as_struct, from_struct, staged
from cimeter.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.with_verdict(docs.select(as_struct(docs), "text", "lang"))
    return judged.filter("quality.kept").select(*from_struct(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def personal_data_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return byte_bpe.with_tokens(docs).select("doc_id", "source", "tokens", "n_tokens")


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-duplicates", near_duplicates),
    ("personal data", personal_data_redaction),
    ("source mix", source_mix),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
