"""Plans that take a Spark session and a data directory and run one operator on a full table with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import quality
from adtally.llm.divergence import source_divergence
from adtally.llm.encoding import round_trip
from adtally.llm.exact_search import exact_top_k, quantize_embeddings
from adtally.llm.graph_search import nearest_neighbours
from adtally.llm.language import fit_language_model, identify_languages
from adtally.llm.near_duplicates import near_duplicates
from adtally.llm.neighbour_graph import build_graph
from adtally.llm.packing import pack_documents
from adtally.llm.repeated_spans import remove_repeated_spans
from adtally.llm.simhash import simhash_groups
from adtally.llm.tokenizer import Tokenizer
from adtally.llm.whitening import ShiftedMean, fit_whitening, identity_error, whiten
from adtally.sources.inputs import read_with_inferred_schema
from adtally.sources.scratch import staged

# The search reports use one in this many rows as a query.
_QUERY_STRIDE = 20

# The whitening report shifts its vectors by this offset, at which the covariance is accurate only if centred first.
_LARGE_OFFSET = 1_000_000


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text, for comparing tokenizers."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return round_trip(docs, Tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(read_with_inferred_schema(spark, data_dir, "documents"))


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_with_inferred_schema(spark, data_dir, "documents"), Tokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the labels is ``held_out`` for evaluation."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.fit_quality_model(
        docs, read_with_inferred_schema(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated spans and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is ``held_out`` for evaluation."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by inner product, after quantizing to steps of 1/64."""
    vectors = quantize_embeddings(
        read_with_inferred_schema(spark, data_dir, "embeddings"), 64
    )
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every twentieth embedding using graph search."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(vectors), vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0)
    )


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 16 whitened components, fitted on the distinct vectors quantized to steps of 1/64."""
    quantized = quantize_embeddings(
        read_with_inferred_schema(spark, data_dir, "embeddings"), 64
    ).filter("embedding IS NOT NULL")
    vectors = quantized.select(
        "vec_id",
        F.transform("embedding", lambda x: x + _LARGE_OFFSET).alias("embedding"),
    )
    with staged(
        vectors.select("embedding").distinct(), "distinct-vectors"
    ) as distinct_vectors:
        model = fit_whitening(distinct_vectors, n_components=16)
        error = identity_error(distinct_vectors, model)
    whitened = whiten(vectors, model).select(
        "vec_id", _scaled_deviation(model.centre).alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups = simhash_groups(read_with_inferred_schema(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the other sources in its language, and its overrepresented terms."""
    return source_divergence(read_with_inferred_schema(spark, data_dir, "documents"))


def _scaled_deviation(centre: ShiftedMean) -> Column:
    """Return an integer ``embedding``'s exact squared distance from the mean times n squared, or null on long overflow."""
    origin, offset_sums = (
        F.lit(values.tolist()).try_cast("array<long>")
        for values in (centre.origin, centre.excess)
    )
    offsets = F.zip_with(
        "embedding", origin, lambda x, x0: F.try_subtract(F.coalesce(x, F.lit(0)), x0)
    )
    deviations = F.zip_with(
        offsets,
        offset_sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(centre.n)), total),
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
