"""Queries that run each corpus operator on a full table and return a compact, auditable result.

Where a query can be expressed in SQL, the equivalent DuckDB statement is defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.arrays import array_literal
from tasktally.llm.decontamination import find_leaks
from tasktally.llm.embeddings import find_near_duplicate_vectors
from tasktally.llm.jaccard import find_jaccard_groups
from tasktally.llm.licenses import scan_licenses
from tasktally.llm.packing import pack_documents, explode_packed_pieces
from tasktally.llm.pii import find_personal_data, fit_span_model
from tasktally.llm.pii_candidates import BASE_KINDS
from tasktally.llm.tables import read_corpus_table, read_severity_labels
from tasktally.llm.token_store import TokenStore
from tasktally.llm.toxicity import fit_severity, score_severity
from tasktally.llm.urls import apply_url_rules

URL_RULES = [
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item and report the top match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    top_leak = F.get("leaks", 0)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(top_leak["coverage"], F.lit(0.0)).alias("coverage"),
        top_leak["item_id"].alias("item_id"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on labeled documents and predict each document's expected severity and grade."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_severity(
        docs, fit_severity(docs, read_severity_labels(spark, data_dir))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return find_jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward,
        lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY 1, 2),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by linking pairs with the same label and cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back their offsets and checksums."""
    store = TokenStore.write(
        read_corpus_table(spark, data_dir, "documents"), output_dir, end_id=2
    )
    return store.read(spark).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching ``URL_RULES`` rule. Unmatched pages are allowed."""
    rules_array = array_literal(
        URL_RULES, "struct<host: string, path: string, verdict: string>"
    )
    rules = spark.range(1, numPartitions=1).select(F.inline(rules_array))
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = """
WITH rules(domain, prefix, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parsed AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(domain || prefix) DESC) = 1
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the standard licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return piece positions and checksums."""
    pieces = explode_packed_pieces(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
