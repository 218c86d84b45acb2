"""Ready-to-run corpus jobs: each takes a session and the folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cimeter.llm import (
    backoff, byte_bpe, chat, lexical_search, mixing, personal_data, quality, repetition, secrets, simhash, spans,
    toxicity, vector_search, web_archive,
)
from cimeter.llm.storage import staged
from cimeter.sources.tables import read_table


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, with its source's size and target."""
    chosen = mixing.mix(read_table(spark, data_dir, "documents"))
    return (chosen.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    encoded = byte_bpe.with_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    decode = byte_bpe.decoder(spark)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(decode("tokens"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of e-mail addresses, IP addresses, card and phone numbers in all documents."""
    found = personal_data.with_candidates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    candidates = staged(found.select("document.doc_id", "base_spans", "candidates"), "span-candidates")
    weights = personal_data.train_classifier(personal_data.vote_counts(candidates))
    of_kind = [spans.count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return personal_data.with_spans(candidates, weights).select(
        "doc_id", *of_kind, F.sha2(spans.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        spans.spans_text(F.col("spans")).alias("spans"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"])).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it passes."""
    judged = quality.with_verdict(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
    return judged.select("doc_id", "quality.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that a third of the labelled ones never taught."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train_model(*toxicity.training_sample(documents, labels.filter(~held_out)))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as training texts, described by what is read back from them."""
    formatted = chat.format_best(chat.as_replies(conversations)).withColumn("turns", chat.read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(chat.read_learned(F.col("formatted"), F.col("loss_spans")), "")
    return formatted.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its record in a web archive tells it."""
    return web_archive.archive_round_trip(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of the whole corpus."""
    return backoff.score(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one by inner product."""
    rows = staged(vector_search.quantised(read_table(spark, data_dir, "embeddings")), "vectors")
    return vector_search.top_k(rows.filter("vec_id % 50 = 0"), rows)


def lexical_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find benchmark text in the corpus."""
    documents, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.search(documents, items)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, the longest one, and digests of all of them and of the text without."""
    runs = F.col("repetition.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repetition.with_runs(documents.select("doc_id", "text")).withColumn("longest", longest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("repetition.collapsed", 256).alias("collapsed_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of passwords, access keys and other secrets in all documents."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    of_kind = [spans.count_of(kind).alias(f"n_{kind}") for kind in secrets.STRICT]
    return found.select("doc_id", *of_kind, F.sha2(spans.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        spans.spans_text(F.col("spans")).alias("spans"), "n_live", "n_copied")
