"""Named jobs over a folder of corpus tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetlake.llm.chat import fold_events, format_chats, read_loss, read_turns
from facetlake.llm.decontaminate import benchmark_leaks
from facetlake.llm.language import identify_language, learn_languages
from facetlake.llm.mixture import mix_sources
from facetlake.llm.personal_data import KINDS, find_personal_data, fit_secrets
from facetlake.llm.pivot_index import near_vectors
from facetlake.llm.repeated_passages import remove_repeated_passages
from facetlake.llm.simhash import simhash_groups
from facetlake.llm.token_counts import count_tokens
from facetlake.llm.toxicity import learn_toxicity, score_toxicity
from facetlake.llm.web_archive import read_archives, write_archives
from facetlake.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 13 words that an earlier one has are removed."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over 3-word shingles and its group at 3 differing bits or fewer."""
    groups = simhash_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and how much of it fits a context of 1,024 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(_table(spark, data_dir, "documents"), vocabulary, budget=1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "fitting_chars")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    learned = learn_languages(docs.where(_fold(3) != 1))
    found = identify_language(docs, learned)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "narrow")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(_fold(5) != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), predicted)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of 0.9 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"), least_cosine=0.9)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names and units."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2 in turn."""
    mix, docs = mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    taken = mix.groupBy(F.col("doc_id").alias("id")).agg(F.sum("words").alias("taken"))
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every conversation and of its assistants' part, read back from the formatted text."""
    return chat_digests(_table(spark, data_dir, "conversations"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and reads their turns and loss text back as digests."""
    events = rows.select(
        "conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message_id"), F.lit("message").alias("kind"), "role", "text"
    )
    chats = format_chats(fold_events(events))
    turns, loss = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss_spans"))
    read = chats.select("conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_secrets(docs)).select("doc_id", "personal")
    base = F.filter("personal", lambda s: s["kind"] < KINDS.index("secret"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archives every page (in ``folder`` or a new one), and says what the archives hold of each when read back."""
    archives = write_archives(_table(spark, data_dir, "pages"), folder or scratch_path(spark, "web-archives"))
    stored = F.col("record_type") == "response"
    return read_archives(archives).select(
        "page_id",
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
