"""Jobs over a folder of tables, each a function of (spark, folder).

They apply the operators of this package with production parameters to whole tables:
`documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm import (
    centroids,
    collocations,
    exact_dedup,
    language_id,
    licenses,
    line_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    personal_data,
    quality,
    sentence_pieces,
    vector_search,
)
from loomstar.sources.tables import read_table

# A corpus of one large crawl and many curated sources: curated text is preferred three
# to one, and English twice as much as any other language within each of them.
MIX = {("crawl",): 1.0, ("curated",): 3.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}


def mix_levels() -> list[F.Column]:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return [domain, F.col("lang"), F.col("source")]


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document is in the part that nothing is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated elsewhere, and a digest of the rest."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    clean = line_dedup.drop_repeated_lines(documents, line_dedup.LineIndex.of(documents))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def corpus_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much more it resembles documents labelled good than the whole corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return lm_scoring.score(documents, read_table(spark, folder, "labels").where("quality = 1"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that half the corpus's words follow the target mix; id, epoch, source."""
    documents = read_table(spark, folder, "documents")
    return mixing.mix(documents, mix_levels(), MIX).select("doc_id", "epoch", "lang", "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: probability that it is good, learned from two thirds of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    apart = held_out(3, 1)
    model = quality.train(documents, read_table(spark, folder, "labels").where(~apart))
    scored = quality.score(documents, model)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", apart.alias("held_out"), "score", predicted.alias("predicted"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens, and digests of its token ids and of the text decoded from them."""
    return sentence_pieces.token_digests(read_table(spark, folder, "documents"), piece_model())


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from three quarters of the documents that name one."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    apart = held_out(4, 2)
    model = language_id.train(documents.where(~apart))
    found = language_id.identify(documents, model)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document that stays for its text, and how many share that text."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with the family of the licence."""
    documents = read_table(spark, folder, "documents")
    return licenses.find_licenses(documents, licenses.train(documents))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector among all others."""
    vectors = vector_search.quantised(read_table(spark, folder, "embeddings"))
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the class of near duplicates it belongs to, and whether it stays."""
    return near_dedup.near_groups(read_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together rather than apart."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data that patterns find, by kind, and all spans with those a tagger adds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train(documents))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(line("base"), 256).alias("base_sha256"), line("spans").alias("spans")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster of eight, the distance to its centroid, and how tight the clusters are."""
    found = centroids.clusters(centroids.whole_vectors(read_table(spark, folder, "embeddings")))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
