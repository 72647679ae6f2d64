"""Join documents whose sets of word n-grams are similar, through a token-group matrix.

1. Documents with equal sets collapse into one.
2. Similar documents are partitioned into groups: documents that share a key of
   four min-hashes are compared with the smallest document of that key, and
   verified links form the groups.  Two sets at the threshold miss all 32 keys
   with a chance of 5 in 100 million, and more similar sets with less.
3. Where groups share a key, each is stored in blocks with the union of its
   members' tokens.  A document can only link into another group if they share
   one of its rarest tokens and its overlap with a block's union is large enough;
   only such blocks are opened and their members compared one by one.

Hot groups stay cheap: thousands of near copies become one group through links
to a few documents, and only documents outside it are compared with its blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import connected
from clicklens.llm.texts import id_and_text, lower_words, small_batches, texts_of
from clicklens.session import work_dir

SHINGLE = 5
SIMILAR_PERCENT = 80
KEYS, HASHES_PER_KEY = 32, 4
BLOCK = 32

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, KEYS * HASHES_PER_KEY, np.uint64) | np.uint64(1)


def shingles(body: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``SHINGLE`` words; a shorter text is one run."""
    words = lower_words(body)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def group_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys that similar sets share: each combines ``HASHES_PER_KEY`` min-hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), 512):
        np.minimum(least, (tokens[at:at + 512] * _FACTORS[:, None]).min(axis=1), out=least)
    keys = np.arange(1, KEYS + 1, dtype=np.uint64)
    for column in least.reshape(KEYS, HASHES_PER_KEY).T:
        keys = (keys ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _sketches(texts: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, keys``: equal sets have equal digests; empty sets have no keys."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, digests, keys = [], [], [], []
            for doc_id, body in texts_of([batch]):
                tokens = shingles(body.as_py())
                ids.append(doc_id)
                sizes.append(len(tokens))
                digests.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                keys.append(group_keys(tokens) if len(tokens) else [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])

    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _token_sets(texts: DataFrame) -> DataFrame:
    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = list(texts_of([batch.slice(at, 500)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id for doc_id, _ in rows], pa.int64()),
                     pa.array([shingles(body.as_py()).view(np.int64) for _, body in rows], pa.list_(pa.int64()))],
                    ["doc", "tokens"])

    return texts.mapInArrow(tokens, "doc long, tokens array<long>")


def _overlap(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b))


def _are_similar(a: str, b: str) -> Column:
    both = _overlap(a, b)
    return 100 * both >= SIMILAR_PERCENT * (F.size(a) + F.size(b) - both)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar."""
    left = sets.select(F.col("doc").alias("a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("tokens").alias("tokens_b"))
    return pairs.join(left, "a").join(right, "b").filter(_are_similar("tokens_a", "tokens_b")).select("a", "b")


def _members(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``key, doc, group`` for the keys under which documents of several groups meet."""
    member = (shared.select("key", "doc").join(groups, F.col("doc") == F.col("a"), "left")
              .select("key", "doc", F.coalesce("b", "doc").alias("group")))
    mixed = member.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g < h").select("key")
    return member.join(mixed, "key")


def _rarest_tokens(grouped: DataFrame) -> DataFrame:
    """``group, doc, token, size, rest``: of each document, the tokens of which a similar one must share at least one.

    ``size`` counts the document's tokens and ``rest`` those from this one on.

    With all tokens in one order, two sets of which 80 percent agree share a
    token among the first 20 percent of each.  Ordering by the number of groups
    that hold a token leaves passages common to many documents to the end.
    """
    tokens = grouped.select("group", "doc", F.explode("tokens").alias("token"))
    spread = tokens.select("token", "group").distinct().groupBy("token").agg(F.count("*").alias("groups"))
    ordered = (tokens.join(spread, "token").groupBy("group", "doc")
               .agg(F.sort_array(F.collect_list(F.struct("groups", "token"))).alias("t")))
    first = F.size("t") - F.ceil(F.size("t") * SIMILAR_PERCENT / 100).cast("int") + 1
    return ordered.select("group", "doc", F.size("t").alias("size"),
                          F.posexplode(F.slice("t", F.lit(1), first)).alias("at", "t")).select(
        "group", "doc", "t.token", "size", (F.col("size") - F.col("at")).alias("rest"))


def _links_into_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of different groups that share a key, found through the groups' token unions."""
    here = members.select("doc", "group").distinct()
    grouped = sets.join(here, "doc").select("group", "doc", "tokens").checkpoint()
    rare = _rarest_tokens(grouped)
    others = rare.groupBy("token", F.col("group").alias("other")).agg(
        F.min("size").alias("other_size"), F.max("rest").alias("other_rest"))
    # From their first shared token on, both must have enough tokens left for the overlap they need.
    enough = ((100 + SIMILAR_PERCENT) * F.least("rest", "other_rest")
              >= SIMILAR_PERCENT * (F.col("size") + F.col("other_size")))
    queries = (rare.join(others, "token").filter((F.col("other") < F.col("group")) & enough)
               .select(F.col("doc").alias("query"), F.col("other").alias("group")).distinct().checkpoint())

    grouped = grouped.join(queries.select("group").distinct(), "group")
    blocks = grouped.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (grouped.join(blocks, "group")
              .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks"))).drop("blocks").checkpoint())
    matrix = placed.groupBy("group", "block").agg(
        F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("union"), F.min(F.size("tokens")).alias("least"))
    query_sets = sets.select(F.col("doc").alias("query"), F.col("tokens").alias("query_tokens"))
    opened = (queries.join(matrix, "group").join(query_sets, "query")
              .filter(100 * _overlap("query_tokens", "union")
                      >= SIMILAR_PERCENT * F.greatest(F.size("query_tokens"), F.col("least")))
              .select("query", "group", "block"))
    return _linked(opened.join(placed.select("group", "block", "doc"), ["group", "block"])
                   .select(F.col("query").alias("a"), F.col("doc").alias("b")), sets)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the group of similar documents each document belongs to.

    Two documents link when their sets of five-word runs have a Jaccard
    similarity of 0.8 or more; a group is all that links lead to, and its id its
    smallest document id.  Texts with fewer than five words count as one run.
    Null texts and texts without words link with nothing and are groups of their
    own.  Rows without an id are left out; repeated rows count as one document
    when their texts agree and link when similar.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts = id_and_text(docs, id_col, text_col).filter(F.col("doc_id").isNotNull())
    with small_batches(spark):
        sketches = _sketches(texts).checkpoint()
    full = sketches.filter(F.col("n_shingles") > 0)
    distinct = full.groupBy("digest").agg(F.min(F.struct("doc_id", "keys")).alias("x")).select("digest", "x.*").checkpoint()

    keys = distinct.select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
    hubs = (keys.groupBy("key").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).filter("hub < last").drop("last"))
    shared = keys.join(hubs, "key").checkpoint()
    chosen = shared.select(F.col("doc").alias("doc_id")).distinct()
    with small_batches(spark):
        sets = _token_sets(texts.join(chosen, "doc_id").dropDuplicates(["doc_id"])).checkpoint()

    to_hub = _linked(shared.filter("doc != hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct(),
                     sets).checkpoint()
    groups = connected(to_hub)
    links = groups.unionByName(_links_into_groups(_members(shared, groups), sets))
    classes = connected(links)

    named = (distinct.select("digest", "doc_id").join(classes, F.col("doc_id") == F.col("a"), "left")
             .select("digest", F.coalesce("b", "doc_id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
