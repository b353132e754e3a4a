"""Detect licenses by the digest of their canonical form, using only built-in Spark functions.

Canonicalization lowercases the text, strips copyright lines and list markers, keeps only letters
and digits, and normalizes spelling variants. The result is unaffected by line wrapping, punctuation
or comment syntax. Each document is hashed in this form and joined to the digests of known license
texts. Each full paragraph and line is matched the same way, since a license is often only part of
a document. License text that differs in any other way is not detected.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.llm.known_licenses import LONG_LICENSE_DIGESTS, known_licenses
from shelflift.llm.texts import whole_text
from shelflift.session import create_literal_df

# Maps spelling variants to their canonical form. Applied after whitespace is removed.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

# Notice prefixes equivalent to "licensed under".
_NOTICE_PREFIX_PATTERN = (
    "^(?:this(?:work|article|code|content|document|file|library|program|project|software)is)?"
    "(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=cc|cr))?"
)

# Line noise to strip: entire copyright lines, and leading list markers on other lines.
_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}\n]"
_LINE_NOISE_PATTERN = (
    rf"(?md)^{_NON_ALNUM_PATTERN}{{0,40}}?(?:(?:copyright {{0,4}}(?:\(c\)|©|\d{{4}}|[<\[])|©|\(c\) ?\d{{4}}).*"
    r"|(?:\d{1,2}[.)]|[a-z]\))[ \t])"
)

# The first paragraph with at least this many letters and digits is treated as the license grant.
_MIN_PARAGRAPH_LENGTH = 100


def scan_licenses(
    documents: DataFrame,
    license_texts: Iterable[tuple[str, str]] | None = None,
    digests: Mapping[str, str] = LONG_LICENSE_DIGESTS,
) -> DataFrame:
    """Return the sorted ``licenses`` detected in ``text`` for each ``doc_id``.

    ``whole_text`` is true if the entire text matches a license, in which case paragraph and line
    matches are ignored. ``license_texts`` holds (identifier, text) pairs and defaults to
    ``known_licenses()``; ``digests`` maps additional identifiers to their ``canonical_digest``.
    Only this reference data is broadcast. Null or empty text matches nothing. Rows with the same
    id, including null, are aggregated into one row with their combined matches.
    """
    license_texts = list(known_licenses() if license_texts is None else license_texts)
    # Spelling normalization cannot halve a text, so longer paragraphs and lines need not be hashed.
    max_bytes = (
        2 * max((len(text.encode()) for _, text in license_texts), default=0)
        + _MIN_PARAGRAPH_LENGTH
    )
    spark = documents.sparkSession
    extra_digests = create_literal_df(
        spark, digests.items(), "license string, digest string"
    )
    known_digests = license_digests(spark, license_texts).unionByName(extra_digests)

    lines = F.col("lines")
    segments = F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
    segment = F.replace("unit", F.lit("\n"))
    full_matches = F.collect_set(F.when(F.col("place") == 0, F.col("license")))
    has_full_match = F.size(full_matches) > 0
    licenses = F.sort_array(
        F.when(has_full_match, full_matches).otherwise(F.collect_set("license"))
    )
    is_candidate = (F.col("place") == 0) | (F.octet_length(segment) <= max_bytes)
    return (
        documents.select("doc_id", _canonical_lines(whole_text()).alias("lines"))
        .select(
            "doc_id",
            F.posexplode_outer(F.array_distinct(segments)).alias("place", "unit"),
        )
        .withColumn("digest", F.when(is_candidate, _digest(segment)))
        .join(F.broadcast(known_digests), "digest", "left")
        .groupBy("doc_id")
        .agg(licenses.alias("licenses"), has_full_match.alias("whole_text"))
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the full text's canonical form."""
    return _digest(F.replace(_canonical_lines(text), F.lit("\n")))


def license_digests(
    spark: SparkSession, license_texts: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a ``digest`` to ``license`` lookup table for each text and its grant paragraph.

    Grant paragraphs shared by multiple licenses are excluded.
    """
    paragraphs = F.split("lines", "\n\n")
    grant = F.get(
        F.filter(paragraphs, lambda p: F.length(p) >= _MIN_PARAGRAPH_LENGTH), 0
    )
    segment = F.replace("unit", F.lit("\n"))
    by_digest = Window.partitionBy("digest")
    return (
        create_literal_df(spark, license_texts, "license string, text string")
        .select("license", _canonical_lines(F.col("text")).alias("lines"))
        .select("license", F.posexplode(F.array("lines", grant)).alias("place", "unit"))
        .filter(segment != "")
        .withColumn("digest", _digest(segment))
        .withColumn(
            "unique",
            F.min("license").over(by_digest) == F.max("license").over(by_digest),
        )
        .filter((F.col("place") == 0) | F.col("unique"))
        .select("digest", "license")
        .distinct()
    )


def _canonical_lines(text: Column) -> Column:
    """Normalize text to lowercase letters and digits, preserving newlines."""
    cleaned = F.regexp_replace(F.lower(text), _LINE_NOISE_PATTERN, "")
    return F.regexp_replace(
        F.replace(cleaned, F.lit("&"), F.lit("and")), f"{_NON_ALNUM_PATTERN}+", ""
    )


def _digest(segment: Column) -> Column:
    for variant, canonical in _SPELLING_VARIANTS.items():
        segment = F.replace(segment, F.lit(variant), F.lit(canonical))
    return F.sha2(
        F.regexp_replace(segment, _NOTICE_PREFIX_PATTERN, "licensedunder"), 256
    )
