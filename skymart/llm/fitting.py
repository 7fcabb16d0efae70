"""Shared classifier training utilities: size-bounded sampling of labelled texts and a convex loss minimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from skymart.llm.batches import ROW_BYTES
from skymart.sources.scratch import ScratchFolder


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of non-null ``doc_id`` and ``label``, deterministically by a hash of the id."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    return valid_labels.orderBy(xxhash64("doc_id"), "label").limit(max_rows)


def collect_labelled(
    documents: DataFrame, sampled_labels: DataFrame, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the full texts and labels of as many sampled documents as fit in ``max_bytes``, in hash order.

    The label sample is bounded, so it is broadcast and the corpus is scanned once without a shuffle. Rows are
    deduplicated on text and label, and null texts are treated as empty strings.
    """
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        materialized = scratch.spill(
            labelled.withColumn("draw", xxhash64("text", "label")), "labelled"
        )
        selected_hashes = []
        for row_hash, size in sorted(
            materialized.select("draw", octet_length("text") + ROW_BYTES).collect()
        ):
            if size <= max_bytes:
                selected_hashes.append(row_hash)
                max_bytes -= size
        sample_keys = documents.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, pa.int64())})
        )
        sample = (
            materialized.join(broadcast(sample_keys), "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Run L-BFGS on ``loss_fn``, which returns (loss, gradient), until the relative improvement is within ``tolerance``."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    while True:
        step = _newton_step(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if not improvement > tolerance * max(abs(loss), 1):
            return params
        if (curvature := step @ grad_delta) > 0:
            history.append((step, grad_delta, curvature))


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / curvature) * step
    return direction
