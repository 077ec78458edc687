"""Manual search: BM25 keyword search, hashed TF-IDF embeddings, vector and
hybrid search, question routing, evidence collection and index sync.

Keyword search looks the words of many questions up in inverted indexes of
blocks of chunks, and only the best five of a block leave it per question.

Embeddings are signed feature-hashing vectors (a fixed number of
dimensions, L2-normalised), computed with Spark expressions only, so any
chunk or question is embedded the same way on any executor.  Vector and
hybrid search use the same blocked exact top-k operator.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.functions.text import ascii_words, unicode_tokens
from shoplake.operators.knn import top_k_blocked
from shoplake.plans.manuals import CHUNK_COLUMNS, chunks_from_prepared, manual_chunks
from shoplake.session import materialise
from shoplake.sources import read_table

# BM25 parameters: k1 = 1.2, b = 0.75.
K1, B = 1.2, 0.75

# Question routing vocabularies (ASCII words, lower case).
ANALYTICS_WORDS = ["revenue", "sales", "sold", "purchase", "conversion", "customer", "country", "top"]
MANUAL_WORDS = ["how", "safety", "maintain", "maintenance", "error", "repair", "warranty", "bit"]

EMBED_DIM = 256


def _postings(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(chunk_id, token, tf) postings and (chunk_id, dl) lengths of the chunk texts."""
    toks = chunks.select("chunk_id", F.explode(unicode_tokens(F.coalesce("chunk_to_embed", F.lit("")))).alias("token"))
    postings = toks.groupBy("chunk_id", "token").agg(F.count(F.lit(1)).alias("tf"))
    lengths = chunks.select("chunk_id").join(
        postings.groupBy("chunk_id").agg(F.sum("tf").alias("dl")), "chunk_id", "left") \
        .select("chunk_id", F.coalesce("dl", F.lit(0)).alias("dl"))
    return postings, lengths


def bm25_scores(chunks: DataFrame, questions: DataFrame) -> DataFrame:
    """(question_id, chunk_id, score) for every pair sharing at least one token."""
    postings, lengths = _postings(chunks)
    n = chunks.select(F.count(F.lit(1))).scalar()
    avgdl = lengths.select(F.avg("dl")).scalar()
    df = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(1.0) + (n - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    weighted = postings.join(df, "token").join(lengths, "chunk_id").select(
        "chunk_id", "token",
        (idf * F.col("tf") * F.lit(K1 + 1) /
         (F.col("tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / avgdl))).alias("_w"))
    qtok = questions.select("question_id", F.explode(F.array_distinct(unicode_tokens(F.col("text")))).alias("token"))
    return qtok.join(weighted, "token").groupBy("question_id", "chunk_id").agg(F.sum("_w").alias("score"))


def _gathered(weighted: DataFrame, id_col: str, weight: F.Column) -> DataFrame:
    """(id, terms) of rows (id, token, ...): the hash and weight of each token of an id."""
    term = F.struct(F.xxhash64("token").alias("term"), weight.cast("double").alias("weight"))
    return weighted.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(term)).alias("terms"))


def bm25_terms(chunks: DataFrame, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, terms) of the chunks and of the questions; BM25 is the sum of the products of the weights they share."""
    postings, lengths = _postings(chunks)
    n = chunks.select(F.count(F.lit(1))).scalar()
    avgdl = lengths.select(F.avg("dl")).scalar()
    df = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    asked = questions.select("question_id", F.explode(F.array_distinct(unicode_tokens(F.col("text")))).alias("token")) \
        .groupBy("question_id", "token").agg(F.count(F.lit(1)).alias("times")).join(df, "token")
    idf = F.log(F.lit(1.0) + (n - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    tf = F.col("tf") * F.lit(K1 + 1) / (F.col("tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / avgdl))
    return (_gathered(postings.join(lengths, "chunk_id"), "chunk_id", tf),
            _gathered(asked, "question_id", F.col("times") * idf))


def bm25_search(chunks: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """Top-k chunks per question by BM25 (score > 0; ties by chunk id)."""
    corpus, asked = map(materialise, bm25_terms(chunks, questions))
    top = top_k_blocked(asked, corpus, k).withColumnsRenamed({"query_id": "question_id", "corpus_id": "chunk_id"})
    return top.join(chunks.select("chunk_id", "source_path"), "chunk_id").select(
        "question_id", "chunk_id", "source_path", "score", "rank")


def bm25_manual_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each question, the five manual chunks with the highest BM25 relevance."""
    return bm25_search(materialise(manual_chunks(spark, base_dir)), read_table(spark, base_dir, "questions"))


def hashed_vectors(docs: DataFrame, id_col: str, text_col: str, dim: int = EMBED_DIM, idf: DataFrame | None = None,
                   idf_unseen: F.Column | float = 1.0) -> DataFrame:
    """(id, vec) signed feature-hashing vectors, L2-normalised; texts without tokens get none.

    A token adds sign(token) * (1 + ln tf) to dimension hash(token) mod dim, so a
    vector depends on its own text alone.  With ``idf`` (token, idf) each token also
    counts by its weight, and tokens without one by ``idf_unseen``.  Per document at most ``dim`` entries are
    gathered, so the vector build never holds more than one document's
    dimensions at a time.
    """
    toks = docs.select(id_col, F.explode(unicode_tokens(F.col(text_col))).alias("token"))
    tf = toks.groupBy(id_col, "token").agg(F.count(F.lit(1)).alias("tf"))
    sign = F.when(F.pmod(F.xxhash64(F.concat(F.lit("sign:"), "token")), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    weight = F.lit(1.0)
    if idf is not None:
        tf = tf.join(idf.select("token", "idf"), "token", "left")
        weight = F.coalesce(F.col("idf"), idf_unseen if isinstance(idf_unseen, F.Column) else F.lit(idf_unseen))
    weighted = tf.select(id_col, F.pmod(F.xxhash64("token"), F.lit(dim)).cast("int").alias("_i"),
                         (sign * (F.lit(1.0) + F.log("tf")) * weight).alias("_w"))
    per_dim = weighted.groupBy(id_col, "_i").agg(F.sum("_w").alias("_w"))
    sparse = per_dim.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("_i", "_w"))).alias("_e"))
    # Zeros fill the places between the entries.
    filled = F.flatten(F.transform("_e", lambda e, at: F.concat(
        F.array_repeat(F.lit(0.0), e["_i"] - F.coalesce(F.get("_e", at - 1)["_i"], F.lit(-1)) - 1), F.array(e["_w"]))))
    dense = sparse.select(id_col, F.concat(filled, F.array_repeat(
        F.lit(0.0), F.lit(dim - 1) - F.element_at("_e", -1)["_i"])).alias("_v"))
    norm = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + x * x))
    # As the value of an array the norm is computed once per vector, not once per entry.
    unit = F.transform(F.array(norm), lambda n: F.transform("_v", lambda x: (x / n).cast("float")))[0]
    return dense.where(norm > 0).select(id_col, unit.alias("vec"))


def corpus_idf(chunks: DataFrame) -> tuple[DataFrame, F.Column]:
    """(token, idf) over the chunk texts with idf = ln(1 + n / df), and the idf of an unseen token.

    n is a scalar subquery, so nothing runs until the result is used.
    """
    n = chunks.select(F.count(F.lit(1))).scalar()
    postings, _ = _postings(chunks)
    df = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return (df.select("token", F.log(F.lit(1.0) + n / F.col("df")).alias("idf")),
            F.log(F.lit(1.0) + F.greatest(n, F.lit(1))))


def embed_chunks(chunks: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """(chunk_id, vec) embeddings of the chunks' embedding texts, each independent of all other chunks."""
    return hashed_vectors(chunks, "chunk_id", "chunk_to_embed", dim)


def embed_manual_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedding vector of every manual chunk (chunks without any token get none)."""
    return embed_chunks(manual_chunks(spark, base_dir))


def _vector_candidates(chunks: DataFrame, questions: DataFrame, k: int, keyword_weight: float = 0.0) -> DataFrame:
    idf, unseen = corpus_idf(chunks)
    # How rare a word is among the chunks counts on the side of the question.
    corpus = embed_chunks(chunks).withColumnRenamed("chunk_id", "id")
    queries = hashed_vectors(questions, "question_id", "text", idf=idf, idf_unseen=unseen).withColumnRenamed("question_id", "id")
    if keyword_weight:
        terms, asked = map(materialise, bm25_terms(chunks, questions))
        best = top_k_blocked(asked, terms, 1).select(F.col("query_id").alias("id"), F.col("score").alias("best"))
        asked = asked.join(best, "id").select("id", F.transform("terms", lambda t: F.struct(
            t.term.alias("term"), (t.weight * F.lit(keyword_weight) / F.col("best")).alias("weight"))).alias("terms"))
        none = F.array().cast(terms.schema["terms"].dataType)
        corpus, queries = (vectors.join(words, "id", "left").withColumn("terms", F.coalesce("terms", none))
                           for vectors, words in ((corpus, terms), (queries, asked)))
    corpus, queries = materialise(corpus.withColumn("id", F.xxhash64("id"))), materialise(queries)
    top = top_k_blocked(queries, corpus, k, sim_weight=1.0 - keyword_weight)
    ids = chunks.select(F.xxhash64("chunk_id").alias("corpus_id"), "chunk_id", "chunk_to_retrieve", "source_path")
    return top.join(ids, "corpus_id").select(
        F.col("query_id").alias("question_id"), "chunk_id", "chunk_to_retrieve", "source_path",
        "score", "similarity", "rank")


def vector_search(chunks: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """Top-k chunks per question by cosine similarity of hashed embeddings."""
    top = _vector_candidates(chunks, questions, k)
    return top.select("question_id", "chunk_id", "source_path", F.col("similarity").alias("score"), "rank")


def vector_search_manuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each question, the five manual chunks nearest by embedding similarity."""
    return vector_search(materialise(manual_chunks(spark, base_dir)), read_table(spark, base_dir, "questions"))


def hybrid_search(chunks: DataFrame, questions: DataFrame, k: int = 5, keyword_weight: float = 0.5) -> DataFrame:
    """Top-k chunks per question by (1 - w) * cosine + w * BM25 / best BM25 of the question.

    Exact over every chunk: the weights of the words, divided by the question's
    best, are added inside the blocked vector scoring, so no candidate list is cut short.
    """
    return _vector_candidates(chunks, questions, k, keyword_weight).select(
        "question_id", "chunk_id", "chunk_to_retrieve", "source_path", "score", "rank")


def hybrid_search_manuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each question, the five best manual chunks by combined keyword and vector relevance."""
    return hybrid_search(materialise(manual_chunks(spark, base_dir)), read_table(spark, base_dir, "questions"))


def search_manuals(spark: SparkSession, base_dir: str, question: str, k: int = 5) -> DataFrame:
    """Top-k manual passages for one question (hybrid relevance): text, source path and score."""
    q = spark.createDataFrame([(0, question)], "question_id long, text string")
    return hybrid_search(materialise(manual_chunks(spark, base_dir)), q, k).select(
        "rank", "chunk_to_retrieve", "source_path", "score")


def route(questions: DataFrame) -> DataFrame:
    """(question_id, analytics, manuals) by keyword overlap; no analytics word routes to manuals."""
    words = ascii_words(F.col("text"))
    analytics = F.arrays_overlap(words, F.array(*[F.lit(w) for w in ANALYTICS_WORDS]))
    manuals = F.arrays_overlap(words, F.array(*[F.lit(w) for w in MANUAL_WORDS])) | ~analytics
    return questions.select("question_id", analytics.alias("analytics"), manuals.alias("manuals"))


def route_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each question to analytics evidence, manual evidence or both."""
    return route(read_table(spark, base_dir, "questions"))


def passage_evidence(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The best manual passages for each question routed to the manuals, with source path and score."""
    questions = read_table(spark, base_dir, "questions")
    asked = questions.join(route(questions).where("manuals").select("question_id"), "question_id", "left_semi")
    return hybrid_search(materialise(manual_chunks(spark, base_dir)), asked, k).select(
        "question_id", F.lit("passage").alias("kind"), "rank", F.col("chunk_id").alias("ref"),
        "source_path", F.col("chunk_to_retrieve").alias("text"), "score")


# Analytics dataset answering questions that contain each routing word.
DATASET_BY_WORD = {
    "revenue": "revenue_by_product", "sales": "purchases_per_day", "sold": "best_sellers",
    "purchase": "funnel_stages", "conversion": "conversion_by_product", "customer": "top_customers",
    "country": "revenue_by_country", "top": "top5_products_ranked",
}


def index_chunks(chunks: DataFrame) -> DataFrame:
    """A vector index built afresh: the chunks with their ``embedding``, null for those without words."""
    return chunks.select(CHUNK_COLUMNS).join(embed_chunks(chunks).withColumnRenamed("vec", "embedding"), "chunk_id", "left")


def sync_index(index: DataFrame, chunks: DataFrame) -> DataFrame:
    """``index`` (see index_chunks) brought to ``chunks``, with ``embedded_now``.

    Only chunks that the index lacks, or holds with another text to embed, are
    embedded; others keep their vector and take over what else has changed.
    Chunks that are gone leave the index.
    """
    old = index.select("chunk_id", F.struct(F.col("chunk_to_embed").alias("text"), "embedding").alias("_old"))
    found = chunks.select(CHUNK_COLUMNS).join(old, "chunk_id", "left")
    same = F.col("_old").isNotNull() & F.col("_old.text").eqNullSafe(F.col("chunk_to_embed"))
    kept = found.where(same).select(*CHUNK_COLUMNS, F.col("_old.embedding").alias("embedding"), F.lit(False).alias("embedded_now"))
    return kept.unionByName(index_chunks(found.where(~same)).withColumn("embedded_now", F.lit(True)))


def manual_index_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search index over the previous preparation of the manuals, synced to the current one."""
    index = materialise(index_chunks(chunks_from_prepared(read_table(spark, base_dir, "prepared_manuals_previous"))))
    return sync_index(index, materialise(manual_chunks(spark, base_dir))).select(
        "chunk_id", "chunk_to_retrieve", "source_path", "embedding", "embedded_now")


def knowledge_source_plan(desired: DataFrame, registered: DataFrame) -> DataFrame:
    """What to do with each registered source and each desired folder.

    ``desired`` has distinct paths, ``registered`` (source_id, path).  A source is
    kept if its path is desired and deleted otherwise; a desired path that no source
    has is created.  Null paths are sources of another kind and left alone.
    """
    sources = registered.where(F.col("path").isNotNull()).withColumn("_have", F.lit(True))
    both = desired.withColumn("_want", F.lit(True)).join(sources, "path", "full_outer")
    action = F.when(F.col("_have").isNull(), "create").when(F.col("_want").isNull(), "delete").otherwise("keep")
    return both.select("source_id", "path", action.alias("action"))


def knowledge_source_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plan that leaves exactly the folders of the current manuals registered."""
    folder = F.regexp_extract("source_path", "^(?s)(.*/)?", 1)
    desired = read_table(spark, base_dir, "manuals").select(folder.alias("path")).distinct()
    return knowledge_source_plan(desired, read_table(spark, base_dir, "registered_sources"))


def carry_out_source_plan(plan: DataFrame, create: Callable[[str], None], index: Callable[[str], None],
                          delete: Callable[[str], None]) -> None:
    """Apply a source plan: create what is missing, index all desired folders again, and only then delete.

    So the assistant never lacks a source.  ``create`` and ``index`` take a folder,
    ``delete`` a source id.  The plan has one row per source, which the service that
    holds them lists as well.
    """
    steps = {"create": [], "keep": [], "delete": []}
    for row in plan.orderBy("path", "source_id").toLocalIterator():
        steps[row.action].append(row)
    for row in steps["create"]:
        create(row.path)
    for path in sorted({row.path for row in steps["create"] + steps["keep"]}):
        index(path)
    for row in steps["delete"]:
        delete(row.source_id)


KNOWLEDGE_SOURCE_SYNC_SQL = """
WITH want AS (SELECT DISTINCT regexp_extract(source_path, '^(.*/)?', 1) AS path FROM manuals)
SELECT source_id, path, CASE WHEN path IN (SELECT path FROM want) THEN 'keep' ELSE 'delete' END AS action
FROM registered_sources WHERE path IS NOT NULL
UNION ALL
SELECT NULL, path, 'create' FROM want WHERE path NOT IN (SELECT path FROM registered_sources WHERE path IS NOT NULL)"""

ROUTE_QUESTIONS_SQL = f"""
SELECT question_id,
  len(list_intersect(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'), {ANALYTICS_WORDS!r})) > 0 AS analytics,
  len(list_intersect(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'), {MANUAL_WORDS!r})) > 0
  OR len(list_intersect(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'), {ANALYTICS_WORDS!r})) = 0 AS manuals
FROM questions"""
