"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

With a sampling rate of 1.4, each document in a source is included once, plus a second time with probability 0.4.
The flight phase randomly moves these inclusion probabilities to 0 or 1 while preserving the source's expected word
and document counts. The landing phase rounds the remaining few to minimize the error in both totals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    floor,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from lakescope.llm.text import WORD_PATTERN
from lakescope.session import materialize

LANDING_DOCUMENTS = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 10_000,
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, copies) for each row of `docs` (doc_id, text, source).

    Sizes are word counts. A total of `budget` times the corpus size is allocated to sources by `weights`, with each
    source capped at `max_repeats` times its own size. `copies` is the number of times the whole document is sampled.
    The flight phase runs on blocks of about `block_rows` documents, and rows that remain fractional are merged for
    further rounds, so no task loads all of a large source. The result is deterministic given the rows and `seed`.

    Null text has size 0. A null source is treated as a regular source with the key None. Sources with no weight or
    no words get zero copies. Duplicate rows are sampled separately. Empty input returns an empty result; extra
    columns are ignored.
    """
    spark = docs.sparkSession
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))

    # The data collected and broadcast here has at most one row per entry in `weights`.
    source_names = spark.createDataFrame(
        pa.table({"name": pa.array(weights, pa.string())})
    )
    weighted_docs = doc_sizes.join(
        broadcast(source_names), equal_null("source", "name")
    )
    totals = (
        weighted_docs.groupBy("source")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .collect()
    )
    corpus_size = doc_sizes.agg(F.sum("size")).first()[0] or 0
    targets = allocate_budget(
        {row.source: row.size for row in totals},
        weights,
        Fraction(budget) * corpus_size,
        max_repeats,
    )
    block_counts = [math.ceil(row.rows / block_rows) for row in totals]
    plan = pa.table(
        {
            "name": pa.array([row.source for row in totals], pa.string()),
            "source_size": pa.array([row.size for row in totals], pa.int64()),
            "target": pa.array(
                [float(targets[row.source]) for row in totals], pa.float64()
            ),
            "copies": pa.array(
                [float(targets[row.source] / max(row.size, 1)) for row in totals],
                pa.float64(),
            ),
            "blocks": pa.array(block_counts, pa.int64()),
        }
    )
    docs_with_plan = doc_sizes.join(
        broadcast(spark.createDataFrame(plan)), equal_null("source", "name"), "left"
    )
    candidates = docs_with_plan.drop("name").fillna(0, ["target", "copies"])
    candidates = candidates.withColumn("lot", xxhash64("doc_id", "size", lit(seed)))

    is_fractional = col("copies") != floor("copies")
    fan_in = max(2, block_rows // LANDING_DOCUMENTS)
    resolved_dfs = [candidates.filter(~is_fractional)]
    max_blocks = max(block_counts, default=0)
    while max_blocks:
        pending = candidates.filter(is_fractional).withColumn(
            "block", pmod("lot", "blocks")
        )
        candidates = materialize(
            pending.groupBy("source", "block").applyInArrow(
                _sample_block, pending.schema
            )
        )
        resolved_dfs.append(candidates.filter(~is_fractional))
        candidates = candidates.withColumns(
            {"blocks": ceil(col("blocks") / fan_in), "lot": xxhash64("lot")}
        )
        max_blocks = math.ceil(max_blocks / fan_in) if max_blocks > 1 else 0
    columns = [
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        col("copies").cast("int"),
    ]
    return reduce(DataFrame.union, [df.select(columns) for df in resolved_dfs])


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of `docs` by its copy count from `mix_sources`, numbering the copies from 1 in `copy`.

    Rows with the same id and source all use the maximum of their copy counts. Any existing `copy` column
    is replaced.
    """
    copy_counts = (
        mix.filter("copies > 0")
        .groupBy("doc_id", "source")
        .agg(F.max("copies").alias("copies"))
        .alias("drawn")
    )
    join_conditions = [
        equal_null(f"docs.{name}", f"drawn.{name}") for name in ("doc_id", "source")
    ]
    sampled_docs = docs.drop("copy").alias("docs").join(copy_counts, join_conditions)
    return sampled_docs.select(
        "docs.*", explode(sequence(lit(1), "drawn.copies")).alias("copy")
    )


def allocate_budget(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    word_budget: Fraction,
    max_repeats: int,
) -> dict[str | None, Fraction]:
    """Split `word_budget` by weight, capping each source at `max_repeats` times its size and reallocating the rest."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights[source] > 0
    }
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            word_budget * shares[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        word_budget -= targets[source]
        remaining_weight -= shares[source]
    return targets


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, followed by the landing phase if it is the source's only block."""
    block = block.sort_by([("lot", "ascending"), ("copies", "ascending")])
    rng = np.random.default_rng(block["lot"][0].as_py() % 2**64)
    probs, base_copies = np.modf(block["copies"].to_numpy())
    sizes = block["size"].to_numpy().astype(float)
    probs = run_flight_phase(probs, sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.column_names.index("copies"), "copies", pa.array(base_copies + probs)
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move inclusion probabilities to 0 or 1 until at most `LANDING_DOCUMENTS` remain fractional.

    Preserves the word and document totals and the expected value of each probability. With two balancing
    constraints, any three documents have a direction in the null space. Each step moves many disjoint triples along
    these directions until one probability in each triple reaches 0 or 1.
    """
    probs = probs.copy()
    while (
        excess := len(pending := np.flatnonzero((probs > 0) & (probs < 1)))
        - LANDING_DOCUMENTS
    ) > 0:
        triples = rng.permutation(pending)[
            : 3 * min(excess, len(pending) // 3)
        ].reshape(-1, 3)
        current = probs[triples]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - np.rint(updated)) < 1e-12, np.rint(updated), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimizing word and document count error by exhaustive search."""
    pending = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = (np.arange(1 << len(pending))[:, None] >> np.arange(len(pending))) & 1
    errors = roundings - probs[pending]
    # Prioritize the word target: an error of one document costs as much as 1/20 of the mean word count.
    cost = (errors @ sizes[pending]) ** 2 + (
        errors.sum(axis=1) * max(sizes.mean() / 20, 0.1)
    ) ** 2
    rounded = probs.copy()
    rounded[pending] = roundings[cost.argmin()]
    return rounded
