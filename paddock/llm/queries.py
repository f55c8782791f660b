"""One job per operator over the corpus tables of a folder (documents, pages, benchmark, labels, conversations)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.chat_windows import chat_windows, conversation_digests
from paddock.llm.decontamination import is_contaminated, n_hit, with_contamination
from paddock.llm.html_extraction import extract_main_text
from paddock.llm.lexical_search import rank_documents
from paddock.llm.license_scan import with_licenses
from paddock.llm.phrases import mine_phrases
from paddock.llm.pieces import decode_pieces, encode_pieces
from paddock.llm.quality_rules import base_failed, learn_rules, with_text_counts
from paddock.llm.repeated_passages import without_repeats
from paddock.llm.secret_scan import BASE_RULES, find_secrets
from paddock.llm.simhash import near_duplicates
from paddock.llm.site_quality import classify
from paddock.llm.toxicity import with_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, root, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def mark_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how much of each they make up."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found, c = with_contamination(docs, _table(spark, root, "benchmark"), "found"), F.col("found")
    return found.select(
        "doc_id", c["n_words"].alias("n_words"), n_hit(c).alias("n_hit"), F.size(c["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"), is_contaminated(c).alias("contaminated"))


def digest_chat_windows(turns: DataFrame) -> DataFrame:
    """Formats conversations into training windows and tells what these hold of each conversation."""
    return conversation_digests(chat_windows(turns))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it passes the fixed limits and the learned rules."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    rules, c = learn_rules(docs, _table(spark, root, "labels")), F.col("counts")
    return with_text_counts(docs, "counts").select("doc_id", "counts").select(
        "doc_id", *(c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(c).alias("base_failed"), rules.verdict(c).alias("rejected_by")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Chances that each document is low-quality or toxic, from its words, source and language."""
    return classify(_table(spark, root, "documents"), _table(spark, root, "labels"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return encoded(docs).select("doc_id", "n_pieces", "restored", "pieces")


def encoded(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with pieces, n_pieces and restored (the text, null as empty, comes back when decoded)."""
    docs = docs.withColumn("pieces", encode_pieces(F.col(text)))
    return (docs.withColumn("restored", decode_pieces(F.col("pieces")) == F.coalesce(F.col(text).cast("string"), F.lit("")))
            .withColumn("n_pieces", F.size("pieces").cast("bigint")))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands elsewhere, and a digest of what is left without it."""
    return without_repeats(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.length("text").cast("bigint").alias("n_bytes"),
        (F.length("text") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses whose notices each document holds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return with_licenses(docs, "licenses").select("doc_id", "licenses")


def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials."""
    docs = _table(spark, root, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    found, base = F.col("found"), [r.kind for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, base),
                       F.sha2(_spans(F.filter(found, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                       _spans(found).alias("spans"))


def search_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that answer best to the words of each benchmark item."""
    return rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def mine_corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    return with_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))
