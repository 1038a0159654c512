"""Lines that repeat across documents, counted so that documents can come and go.

The index holds three tables: which document has which line (references), in how many
documents each line is and the last of them (counts), and per shard of lines a cuckoo
filter of the lines counted. A batch of documents is first put to the filters: lines
they have not met are new and need no look at the counts. Deleting documents lowers the
counts again and takes lines out of the filters once nobody holds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.cuckoo import CuckooFilter
from loomstar.llm.tables import partitions, stored

BLANKS = b" \t\n\v\f\r"
DOCUMENTS_PER_SHARD = 50_000


def line_id(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks and with A-Z lower-cased; None if it is short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_references(documents: DataFrame, min_chars: int) -> DataFrame:
    """Distinct (line, doc_id) for every line of at least `min_chars` characters."""

    @F.pandas_udf("array<binary>")
    def line_ids(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({i for x in t.split(b"\n") if (i := line_id(x, min_chars))}))

    known = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    lines = known.select(F.explode(line_ids(F.col("text").cast("binary"))).alias("line"), "doc_id")
    return lines.distinct()


def _filter_keys(lines: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(x[:8] for x in lines), np.uint64)


def _met(key: tuple, lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Mark the lines that a filter of their shard may have seen."""
    seen, keys = np.zeros(len(lines), bool), _filter_keys(lines["line"])
    for data in filters["filter"]:
        seen |= CuckooFilter.from_bytes(data).contains(keys)
    return lines[["line", "n_docs", "last_doc"]].assign(met=seen)


def _new_filter(lines: pd.DataFrame) -> pd.DataFrame:
    made = CuckooFilter.of(_filter_keys(lines["line"]))
    return lines[["shard", "layer"]].head(1).assign(filter=made.to_bytes())


def _less(key: tuple, filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """Take lines out of the filter that they were added to."""
    if len(filters) and len(lines):
        left = CuckooFilter.from_bytes(filters["filter"].iloc[0])
        left.remove(_filter_keys(lines["line"]))
        filters = filters.assign(filter=left.to_bytes())
    return filters[["shard", "layer", "filter"]]


@dataclass(frozen=True)
class LineIndex:
    """Lines of the documents taken in so far. Every change returns a new index.

    Documents without a doc_id or text have no lines here. A doc_id must be deleted
    before it is inserted again; repeated rows within one batch count once.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    layers: int = 1

    @classmethod
    def of(cls, documents: DataFrame, min_chars: int = 20, shards: int | None = None) -> LineIndex:
        """Index a first batch of documents."""
        spark = documents.sparkSession
        shards = shards or max(partitions(spark), documents.count() // DOCUMENTS_PER_SHARD)
        references = stored(line_references(documents, min_chars), "line_references")
        counts = stored(_counted(references).withColumn("layer", F.lit(0)), "line_counts")
        return cls(references, counts, stored(_filters(counts, shards), "line_filters"), shards, min_chars)

    def insert(self, documents: DataFrame) -> LineIndex:
        """The index with a further batch of documents."""
        added = stored(line_references(documents, self.min_chars), "line_references")
        shard = _shard(self.shards)
        tested = stored(
            _counted(added)
            .withColumn("shard", shard)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInPandas(_met, "line binary, n_docs long, last_doc long, met boolean"),
            "line_batch",
        )
        old = self.counts.select("line", *(F.col(c).alias(f"old_{c}") for c in ("n_docs", "last_doc", "layer")))
        merged = old.join(tested.where("met"), "line", "full").select(
            "line",
            (F.coalesce("old_n_docs", F.lit(0)) + F.coalesce("n_docs", F.lit(0))).alias("n_docs"),
            F.greatest("old_last_doc", "last_doc").alias("last_doc"),
            F.coalesce("old_layer", F.lit(self.layers)).alias("layer"),
        )
        new = tested.where("NOT met").select("line", "n_docs", "last_doc", F.lit(self.layers).alias("layer"))
        counts = stored(merged.unionByName(new), "line_counts")
        latest = _filters(counts.where(F.col("layer") == self.layers), self.shards)
        return LineIndex(
            self.references.unionByName(added),
            counts,
            stored(self.filters.unionByName(latest), "line_filters"),
            self.shards,
            self.min_chars,
            self.layers + 1,
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose doc_id is in `doc_ids`."""
        gone = doc_ids.select("doc_id").distinct()
        references = stored(self.references.join(gone, "doc_id", "left_anti"), "line_references")
        touched = stored(self.references.join(gone, "doc_id", "left_semi").select("line").distinct(), "lines_touched")
        recounted = _counted(references.join(touched, "line", "left_semi"))
        before = self.counts.join(touched, "line", "left_semi").select("line", "layer")
        now = stored(before.join(recounted, "line", "left"), "lines_recounted")
        counts = self.counts.join(touched, "line", "left_anti").unionByName(now.where("n_docs IS NOT NULL"))
        lost = now.where("n_docs IS NULL").select(_shard(self.shards).alias("shard"), "layer", "line")
        filters = (
            self.filters.groupBy("shard", "layer")
            .cogroup(lost.groupBy("shard", "layer"))
            .applyInPandas(_less, "shard long, layer int, filter binary")
        )
        return LineIndex(
            references,
            stored(counts, "line_counts"),
            stored(filters, "line_filters"),
            self.shards,
            self.min_chars,
            self.layers,
        )


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards))


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _filters(counts: DataFrame, shards: int) -> DataFrame:
    lines = counts.select(_shard(shards).alias("shard"), "layer", "line")
    return lines.groupBy("shard", "layer").applyInPandas(_new_filter, "shard long, layer int, filter binary")


def drop_repeated_lines(documents: DataFrame, index: LineIndex, min_documents: int = 3) -> DataFrame:
    """Drop lines found in at least `min_documents` documents from all but the last of them.

    `documents` are documents that the index holds. Returns their columns with `text`
    holding the lines that stay, and n_lines and n_dropped (lines before, lines dropped),
    which replace columns of these names. A null or empty text is one empty line.
    """
    repeated = index.counts.where(F.col("n_docs") >= min_documents).select("line", "last_doc")
    drops = (
        index.references.join(repeated, "line")
        .where(F.col("doc_id") != F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_holder"))
        .agg(F.collect_list("line").alias("_drops"))
    )
    min_chars = index.min_chars

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, dropped in zip(texts, drops):
            lines = kept = (text or b"").split(b"\n")
            if dropped is not None:
                dropped = set(dropped)
                kept = [x for x in lines if line_id(x, min_chars) not in dropped]
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.join(drops, documents["doc_id"] == drops["_holder"], "left")
    clean = joined.select(*others, cleaned(F.col("text").cast("binary"), F.col("_drops")).alias("_clean"))
    return clean.select(
        *(F.col(f"_clean.{c}").alias(c) if c == "text" else F.col(c) for c in documents.columns if c in (*others, "text")),
        "_clean.n_lines",
        "_clean.n_dropped",
    )
