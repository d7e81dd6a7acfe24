"""The operators applied to the stored tables, as functions of (spark, tables folder).

Tables are ``<name>.parquet`` in the folder. Every function reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm import clusters, contamination, licences, links, mixing, passages, personal_data, quality, simhash, substrings, tokens, vectors
from profileflow.llm.storage import stored

# A document is kept when its quality score reaches this.
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, SHINGLE_BITS = 4, 4
WINDOW_WORDS = 13
PASSAGE_WORDS = 20
STRING_BYTES = 50
COSINE = 0.93
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Target mix: natural shares of sources and topics tempered by a power, main languages fixed.
SOURCE_POWER, TOPIC_POWER = 0.5, 0.8
# Share of a corpus' tokens that the mix draws.
MIX_SIZE = 0.5
# What these leave of 1 goes to all other languages and to documents without one.
LANGUAGE_SHARES = {"en": 0.5, "fr": 0.15, "de": 0.15, "es": 0.15}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are never used to fit a model."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, described: DataFrame, tables_dir: str) -> quality.Discriminant:
    """The discriminant fitted on the documents that have a quality label, held-out ones aside."""
    labels = table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(described.join(labels, "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: its score, and 1 in ``predicted`` if it reaches the threshold."""
    described = stored(quality.describe(table(spark, tables_dir, "documents")), "statistics")
    return quality.score(described, quality_model(spark, described, tables_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked with."""
    found = simhash.near_duplicates(
        table(spark, tables_dir, "documents"), shingle=SHINGLE_WORDS, max_bits=SHINGLE_BITS
    )
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is quoted from benchmark items, and from which.

    A document counts as contaminated when a twentieth of its words lie in quoted windows.
    """
    index = contamination.build_index(table(spark, tables_dir, "documents"))
    found = contamination.search(index, table(spark, tables_dir, "benchmark"), window=WINDOW_WORDS)
    items = F.array_sort(F.array_distinct(F.transform("items", lambda x: x.cast("string"))))
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def topic() -> Column:
    """What kind of text a document is, from the marks it carries."""
    text = F.col("text")
    return (
        F.when(text.contains("icense"), "legal")
        .when(text.contains(" | "), "table")
        .when(text.contains("@"), "contact")
        .otherwise("prose")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The documents drawn for the target mix, with their probability."""
    groups = {
        "source": (F.col("source"), SOURCE_POWER),
        "lang": (F.col("lang"), LANGUAGE_SHARES),
        "topic": (topic(), TOPIC_POWER),
    }
    return mixing.sample_to_targets(docs, groups, mixing.token_count("text"), size=MIX_SIZE)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn so that sources, languages and topics reach their target shares."""
    drawn = mixed(table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text"))
    return drawn.select("doc_id", "source", "lang", topic().alias("topic"), mixing.token_count("text").alias("n_tokens"), "probability")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    described = stored(quality.describe(docs), "statistics")
    good = quality.score(described, quality_model(spark, described, tables_dir)).where(F.col("score") >= QUALITY_THRESHOLD)
    return docs.join(good.select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, shingle=SHINGLE_WORDS, max_bits=SHINGLE_BITS)
    return docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that are contaminated by benchmark items."""
    found = contamination.search(
        contamination.build_index(docs), table(spark, tables_dir, "benchmark"), window=WINDOW_WORDS
    )
    bad = found.where(is_contaminated()).select(F.col("key").alias("doc_id"))
    return docs.join(bad, "doc_id", "left_anti")


def drawn_for_the_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents for the target mix; adds their probability."""
    return mixed(docs)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that passages repeated from earlier documents take up."""
    return passages.remove_repeats(table(spark, tables_dir, "documents"), k=PASSAGE_WORDS, digest_only=True)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents have too; documents left without words go."""
    cut = passages.remove_repeats(docs, k=PASSAGE_WORDS).where("n_removed = 0 or n_removed < n_words")
    kept = docs.drop("text", "n_chars").join(cut.select("doc_id", F.col("kept").alias("text")), "doc_id")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that strings repeated from earlier documents take up."""
    return substrings.remove_repeats(table(spark, tables_dir, "documents"), length=STRING_BYTES, digest_only=True)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between vectors of the same label, and the one vector to keep of each component."""
    found = vectors.near_duplicates(table(spark, tables_dir, "embeddings"), cosine=COSINE)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page, by rules or else by its host's links."""
    return links.verdicts(table(spark, tables_dir, "pages"), URL_RULES)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and of each of its lines."""
    return tokens.section_tokens(table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every document, by its own notice or by that of its source and language."""
    docs = table(spark, tables_dir, "documents")
    return licences.licences(docs, F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable vector after three rounds of k-means with sixteen centroids."""
    return clusters.clusters(table(spark, tables_dir, "embeddings"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds email or IP addresses, card or phone numbers.

    Counts and digest are those of the spans that patterns find; ``spans`` has what the tagger adds too.
    """
    found = personal_data.find(table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    count = lambda kind: F.size(of_kind(F.col("patterned"), kind)).cast("long").alias(f"n_{kind}")
    every = F.flatten(F.array(*[F.array_sort(of_kind(F.concat("patterned", "tagged"), kind)) for kind in personal_data.KINDS]))
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(written(F.col("patterned")), 256).alias("base_sha256"),
        written(every).alias("spans"),
    )
