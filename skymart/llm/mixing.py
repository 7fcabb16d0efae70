"""Mix sources to target weights using hash-based sampling.

Each document has a deterministic sampling key, ``draw``, which is a hash of its ID. A source is repeated for as many
full epochs as fit in its target, and documents whose hash is below a threshold are included once more. The threshold is
found from histograms of word counts by hash, refining only the bucket that crosses the budget until it holds one
document. Documents are never sorted or shuffled, and because all budgets use the same hash order, a smaller mix is
always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skymart.llm.batches import annotate, make_temp_column_name
from skymart.llm.tokens import PRESERVE_CASE, Words
from skymart.operators.relational import summarise
from skymart.sources.scratch import spill

Source = str | None

DRAW_BITS, BUCKET_BITS = 60, 10
MAX_EPOCHS = 3
# Weights and quotas are configuration with one entry per source. This bounds what is collected and broadcast.
MAX_SOURCES = 100_000
# Schema of the search state: the threshold is among the hashes starting with ``prefix``, with ``budget`` words left.
_SEARCH = "search int, wanted_source string, prefix bigint, budget double"


@dataclass(frozen=True)
class Quota:
    """Sampling quota for a source: ``epochs`` copies of each document, plus one if its hash is below ``threshold``."""

    source: Source
    source_size: int
    target: float
    epochs: int
    threshold: int


@dataclass(frozen=True)
class Mix:
    quotas: list[Quota]
    seed: int


def measure_documents(documents: DataFrame) -> DataFrame:
    """Materialise a table of ``doc_id``, ``source`` and ``size`` (word count). Null and empty texts have size 0."""
    sizes_df = annotate(
        documents,
        lambda texts: {"size": Words(texts, PRESERVE_CASE).counts},
        "size bigint",
        "text",
    )
    return spill(sizes_df.select("doc_id", col("source").cast("string"), "size"))


def count_words_by_source(sizes_df: DataFrame) -> dict[Source, int]:
    """Return the total word count per source. Null is treated as its own source."""
    totals = (
        summarise(sizes_df, ["source"], "sum(size)").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing."
        )
    return dict(totals)


def assign_cyclic_weights(
    sources: Iterable[Source], pattern: Sequence[float] = (1, 2, 3)
) -> dict[Source, float]:
    """Assign the weights in ``pattern`` round-robin to the sources in code point order, null last."""
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(pattern)
        )
    )


def allocate_budget(
    totals: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float = MAX_EPOCHS,
) -> dict[Source, Fraction]:
    """Allocate a word budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Budgets and weights can't be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in totals if weights.get(source)
    }
    targets = dict.fromkeys(totals, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: totals[source] / active_weights[source]
    ):
        targets[source] = min(
            budget_left * active_weights[source] / weight_left,
            Fraction(max_epochs) * totals[source],
        )
        budget_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def plan_mixes(
    sizes_df: DataFrame,
    totals: Mapping[Source, int],
    weights: Mapping[Source, float],
    budgets: Sequence[float],
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> list[Mix]:
    """Plan one mix per word budget, sharing the same passes over the data across all budgets.

    ``sizes_df`` comes from ``measure_documents`` and ``totals`` from ``count_words_by_source``.

    Documents are never split, so a source deviates from its target by at most half a document; at exactly half, the
    document is included. Rows with the same ID, including null, are included or excluded together. A source with no
    weight or no words gets a zero quota.
    """
    allocations = [
        allocate_budget(totals, weights, budget, max_epochs) for budget in budgets
    ]
    remainders = {
        (source, targets[source] % size)
        for targets in allocations
        for source, size in totals.items()
        if size
    }
    thresholds = _find_thresholds(
        sizes_df.where("size > 0").withColumn("draw", _draw(seed)), list(remainders)
    )

    def build_quota(source: Source, target: Fraction) -> Quota:
        epochs, remainder = divmod(target, totals[source] or 1)
        return Quota(
            source,
            totals[source],
            float(target),
            epochs,
            thresholds.get((source, remainder), 0),
        )

    return [
        Mix([build_quota(*entry) for entry in targets.items()], seed)
        for targets in allocations
    ]


def with_copies(documents: DataFrame, mix: Mix) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the row's repeat count in the mix (0 for an unknown source)."""
    schema = "source string, source_size bigint, target double, epochs bigint, threshold bigint"
    quota_col = make_temp_column_name()
    quotas_df = _create_lookup_df(
        documents.sparkSession, map(asdict, mix.quotas), schema
    ).select(struct("*").alias(quota_col))
    quota = col(quota_col)
    copies = coalesce(
        quota["epochs"] + (_draw(mix.seed) < quota["threshold"]).cast("bigint"), lit(0)
    )
    return (
        documents.join(
            broadcast(quotas_df),
            col("source").cast("string").eqNullSafe(quota["source"]),
            "left",
        )
        .withColumns(
            {
                "source_size": quota["source_size"],
                "target": quota["target"],
                "copies": copies,
            }
        )
        .drop(quota_col)
    )


def apply_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the mixed corpus, with one row per copy of each sampled document and a zero-based ``epoch`` column."""
    row_col = make_temp_column_name()
    sampled_df = with_copies(
        documents.select(struct("*").alias(row_col), "doc_id", "source"), mix
    ).where("copies > 0")
    exploded_df = sampled_df.select(
        row_col, explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    )
    return exploded_df.select(
        col(row_col).withField("epoch", col("epoch")).alias(row_col)
    ).select(f"{row_col}.*")


def _draw(seed: int) -> Column:
    return shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - DRAW_BITS)


def _find_thresholds(
    hashed_df: DataFrame, targets: list[tuple[Source, Fraction]]
) -> dict[tuple[Source, Fraction], int]:
    """For each (source, word count) target, find the hash threshold whose sample is closest to that word count."""
    thresholds = {}
    searches = [
        {
            "search": search_id,
            "wanted_source": source,
            "prefix": 0,
            "budget": float(word_count),
        }
        for search_id, (source, word_count) in enumerate(targets)
        if word_count
    ]
    shift = DRAW_BITS
    while searches:
        searches_df = _create_lookup_df(hashed_df.sparkSession, searches, _SEARCH)
        candidates_df = hashed_df.join(
            broadcast(searches_df),
            expr(f"source <=> wanted_source AND draw >> {shift} = prefix"),
        )
        shift -= BUCKET_BITS
        group_keys = ["search", "source", "budget", f"draw >> {shift} AS bucket"]
        boundary_buckets_df = (
            summarise(
                candidates_df,
                group_keys,
                "sum(size) AS words",
                "min(draw) AS lowest",
                "max(draw) AS highest",
            )
            .selectExpr(
                "*",
                "budget - (sum(words) OVER (PARTITION BY search ORDER BY bucket) - words) AS rest",
            )
            .where("0 <= rest AND rest < words")
        )
        searches = []
        for row in boundary_buckets_df.collect():
            if row.lowest == row.highest:
                thresholds[targets[row.search]] = row.lowest + (
                    2 * row.rest >= row.words
                )
            else:
                searches.append(
                    {
                        "search": row.search,
                        "wanted_source": row.source,
                        "prefix": row.bucket,
                        "budget": row.rest,
                    }
                )
    return thresholds


def _create_lookup_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
    )
