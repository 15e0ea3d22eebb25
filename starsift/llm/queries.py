"""Queries that run each corpus operator on its full table, as functions of `(spark, data_dir)`.

Results are auditable summaries, with sizes, positions and checksums in place of text and token ids.
Operators that produce files write them to scratch space, from which they are read back.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import tables
from starsift.llm.kd_search import exact_top_k
from starsift.llm.language_id import fit_language_model
from starsift.llm.mixing import MixPlan, plan_mix, round_robin_weights
from starsift.llm.multiprobe import build_neighbour_index
from starsift.llm.packing import pack_documents
from starsift.llm.secret_scan import SECRET_PATTERNS, fit_secret_scanner
from starsift.llm.sharding import write_shards
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.token_store import read_token_store, write_token_store
from starsift.llm.tokenizing import resolve_tokenizer_path
from starsift.llm.toxicity import fit_toxicity_model
from starsift.sources.scratch import scratch_path

NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50
SEQUENCE_TOKENS = 4096


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 shuffled shards, balanced to within one row."""
    documents = tables.read_table(spark, data_dir, "documents")
    shards = write_shards(documents, scratch_path(spark, "shards"), NUM_SHARDS)
    text = F.coalesce("record.text", F.lit(""))
    return shards.select(
        "record.doc_id",
        (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of every fiftieth embedding, using cosine LSH."""
    embeddings = tables.read_table(spark, data_dir, "embeddings")
    return build_neighbour_index(embeddings, NUM_NEIGHBOURS).search(
        _select_query_vectors(embeddings)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = tables.read_table(spark, data_dir, "documents")
    is_holdout = tables.is_language_holdout()
    model = fit_language_model(documents.filter(~is_holdout))
    predictions = documents.select("doc_id", model.identify("text").alias("found"))
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and its group at Hamming distance up to three."""
    groups = near_duplicate_groups(tables.read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its regex spans, and all of its spans."""
    documents = tables.read_table(spark, data_dir, "documents")
    detections = documents.select(
        "doc_id", fit_secret_scanner(documents).spans("text").alias("found")
    )
    pattern_spans = _filter_spans_by_kind(*SECRET_PATTERNS)
    return detections.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
        (F.size("found") - F.size(pattern_spans)).cast("long").alias("n_grammar"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compressed token store and read back each document's offset, length and checksum."""
    documents = tables.read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    write_token_store(
        documents, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    documents = tables.read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents, tables.read_toxicity_examples(spark, data_dir)
    )
    is_holdout = tables.is_toxicity_holdout().alias("held_out")
    scored = documents.select("doc_id", is_holdout, model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 4096-token training sequences."""
    return pack_standard_sequences(
        tables.read_table(spark, data_dir, "documents")
    ).drop("ids")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five integer inner products for every fiftieth embedding."""
    embeddings = tables.read_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings, _select_query_vectors(embeddings), NUM_NEIGHBOURS)


TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           CAST(list_dot_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % {QUERY_ID_STRIDE} = 0)
SELECT query_id, CAST(row_number() OVER best_first AS INTEGER) AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words allocated from each document in the standard mix."""
    return plan_standard_mix(
        tables.read_table(spark, data_dir, "documents")
    ).allocation()


def plan_standard_mix(corpus: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus: round-robin source weights 3, 1, 2 and up to two epochs."""
    return plan_mix(corpus, round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def pack_standard_sequences(corpus: DataFrame) -> DataFrame:
    """Pack the corpus into sequences of 4096 lower-case BPE ids, and checksum each piece's ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    pieces = pack_documents(corpus, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    items = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(items, ",")
