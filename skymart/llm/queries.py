"""Predefined corpus jobs. Each takes a Spark session and a directory of corpus tables, and processes a full table.

Where a result, or some of its columns, can be expressed in plain SQL, the equivalent DuckDB query follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skymart.llm import (
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    ordinal_quality,
    quality_rules,
    toxicity,
    web_archives,
)
from skymart.llm.parity_sketch import Similarity
from skymart.llm.tables import in_fold, read_corpus_table, read_texts
from skymart.sources.scratch import new_scratch_path

# Minimum ``labels.quality`` rating that counts as good.
GOOD_QUALITY = 1

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_POSITIONS_SQL = "(SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and marking the rest ``held_out``."""
    documents = read_texts(spark, data_dir)
    held_out = in_fold(2, 4)
    profiles = language_id.fit_language_profiles(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the packages back and return each capture's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "web-archives")
    web_archives.write_packages(read_texts(spark, data_dir, "pages"), archive_dir)
    return web_archives.describe_captures(
        web_archives.read_records(web_archives.read_index(spark, archive_dir))
    )


ARCHIVED_PAGES_SQL = """
    WITH hashed AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::TEXT AS bits,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
        FROM pages
    )
    SELECT page_id, payload_bytes,
           array_to_string(
               ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
           ) AS payload_digest,
           if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
    FROM hashed
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item IDs."""
    documents = read_texts(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
    WITH items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{decontamination.WORD_PATTERN}') AS words FROM benchmark),
    texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{decontamination.WORD_PATTERN}') AS words FROM documents),
    windows AS (
        SELECT item_id::TEXT AS item, least(len(words), 10) AS width,
               unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM items WHERE len(words) > 0
    ),
    places AS (
        SELECT doc_id, place, list(word) OVER next_ten AS ahead FROM {_WORD_POSITIONS_SQL}
        WINDOW next_ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    ),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[:width] = phrase
    )
    SELECT doc_id, any_value(size) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS size FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def plan_balanced_mix(document_sizes: DataFrame) -> mixing.Mix:
    """Plan a mix the same size as the corpus, with source weights cycling through 1, 2, 3 in source name order."""
    totals = mixing.count_words_by_source(document_sizes)
    return mixing.plan_mixes(
        document_sizes,
        totals,
        mixing.assign_cyclic_weights(totals),
        [sum(totals.values())],
    )[0]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under ``plan_balanced_mix``, with its source's size and target."""
    document_sizes = mixing.measure_documents(read_texts(spark, data_dir))
    mixed = mixing.with_copies(document_sizes, plan_balanced_mix(document_sizes))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules, using ``source`` as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = quality_rules.assess_quality(read_texts(spark, data_dir))
    return assessed.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


LINE_QUALITY_SQL = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
        FROM documents
    ),
    lines AS (
        SELECT *, regexp_extract_all(regexp_replace({_LOWERCASE_TEXT_SQL}, '[0-9]', '0', 'g'), {_WORD_PATTERN}) AS plain
        FROM (SELECT doc_id, source, md5(text) AS version, unnest(string_split(text, chr(10))) AS text FROM texts)
        WHERE len(plain) > 0
    ),
    holders AS (SELECT version FROM lines QUALIFY count(DISTINCT version) OVER (PARTITION BY source, plain) > 4),
    versions AS (
        SELECT md5(text) AS version, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words
        FROM (SELECT DISTINCT text FROM texts WHERE md5(text) IN (FROM holders))
    ),
    shingles AS (
        SELECT DISTINCT version, string_agg(word, ' ') OVER next_five AS shingle
        FROM (SELECT version, unnest(range(len(words))) AS place, unnest(words) AS word FROM versions)
        WINDOW next_five AS (PARTITION BY version ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY count(*) OVER next_five = 5 OR place = 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY version) AS size FROM shingles),
    links AS (
        SELECT one.version, other.version AS near FROM sized one JOIN sized other USING (shingle)
        GROUP BY one.version, other.version, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ),
    reached AS (
        SELECT version, near FROM links
        UNION SELECT reached.version, links.near FROM reached JOIN links ON reached.near = links.version
    ),
    judged AS (
        SELECT *, count(DISTINCT component) OVER (PARTITION BY source, plain) > 4 AS removed
        FROM lines LEFT JOIN (SELECT version, min(near) AS component FROM reached GROUP BY ALL) USING (version)
    ),
    by_line AS (
        SELECT doc_id, count(*) - count(DISTINCT text) AS twice, sum(removed::INT) AS lines_gone,
               sum(len(plain) * removed::INT) AS words_gone
        FROM judged GROUP BY ALL
    ),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
        FROM {_WORD_POSITIONS_SQL} WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY phrase IS NOT NULL
    ),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    by_window AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(3) steps(step) GROUP BY ALL
    ),
    measured AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[ \\x09-\\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(twice, 0) AS n_dup_lines,
               coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
               coalesce(lines_gone, 0)::BIGINT AS n_removed_lines, coalesce(words_gone, 0)::BIGINT AS n_removed_words
        FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN by_window USING (doc_id)
    )
    SELECT * EXCLUDE (n_removed_lines, n_removed_words),
           NOT base_failed AND n_words - n_removed_words >= greatest(25, n_words / 5) AS kept,
           n_removed_lines, n_removed_words
    FROM measured
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on 80% of the corpus and marking the rest ``held_out``."""
    documents = read_texts(spark, data_dir)
    held_out = in_fold(1, 5)
    model = lm_scoring.fit_language_model(documents.filter(~held_out))
    train_tokens = (
        lit(model.vocabulary.total_tokens).cast("bigint").alias("train_tokens")
    )
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


# DuckDB has no CRC-32, so this query expects a ``folds`` table with ``doc_id`` and ``held_out`` columns.
UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}), ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
           sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the labels and marking the other documents ``held_out``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = in_fold(0, 5)
    documents = read_texts(spark, data_dir)
    model = toxicity.fit_toxicity_model(documents, labels.filter(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    clusters = jaccard_join.cluster_near_duplicates(
        read_texts(spark, data_dir), Similarity(shingle_words=3, percent=90)
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected rating, probability of a good rating (``score``) and resulting ``kept`` flag.

    The model is trained on the ratings of 80% of the documents; the rest are marked ``held_out``.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = in_fold(0, 5)
    documents = read_texts(spark, data_dir)
    model = ordinal_quality.fit_quality_model(documents, labels.filter(~held_out))
    graded = ordinal_quality.grade_documents(documents, model, GOOD_QUALITY).withColumn(
        "held_out", held_out
    )
    kept_expr = "coalesce(tail_probability >= 0.5, true) AS kept"
    return graded.selectExpr(
        "doc_id", "held_out", "expected_grade", "tail_probability AS score", kept_expr
    )
