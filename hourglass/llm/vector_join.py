"""Link embeddings whose cosine is at least a threshold, by int8 tile products.

Equal vectors are one class and enter once.  The classes are dealt into blocks,
and every two blocks meet in a tile.  A tile rounds its vectors to int8 and
multiplies them; the product is off by no more than what the rounding took from
each vector, which is known exactly.  Only where the cosine could reach the
threshold within that bound is it computed again in double precision.

Each tile counts the links of its vectors and writes only those links that
connect something new, so a large group of near copies costs a few rows per
vector.  Comparing all vectors takes work that grows with their square; it is
spread over the tiles, whose size does not grow.

Defined results: vectors that are null, empty, zero, or hold a null or
non-finite component link with nothing; so do vectors of different lengths with
each other; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.components import connected_components
from hourglass.sources.scratch import Scratch

# Vectors of one block; a tile holds two blocks.
BLOCK_VECTORS = 4096

# Rows of a tile that are multiplied at once.
ROWS_AT_ONCE = 1024


def rounded(units: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Unit vectors as int8 numbers times one scale, and the length of what each lost."""
    scale = float(np.abs(units).max()) / 127
    codes = np.rint(units / scale).astype(np.int8)
    # A little more than measured covers the rounding of the measurement.
    return codes, scale, np.linalg.norm(units - codes * scale, axis=1) + 1e-12


def tile_links(rows: np.ndarray, columns: np.ndarray, threshold: float):
    """Yield (first row, links) for runs of rows, where links[i, j] tells that row i and column j reach the threshold."""
    row_codes, row_scale, row_loss = rounded(rows)
    column_codes, column_scale, column_loss = rounded(columns)
    # Single precision holds sums of int8 products exactly up to 1040 components.
    kind = np.float32 if rows.shape[1] <= 1040 else np.float64
    columns_ready = column_codes.astype(kind).T
    worst = column_loss.max()
    for at in range(0, len(rows), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        least = (threshold - worst - row_loss[part] * (1 + worst)) / (row_scale * column_scale)
        possible = row_codes[part].astype(kind) @ columns_ready >= np.floor(least)[:, None].astype(kind)
        links = np.zeros_like(possible)
        in_rows, in_columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        if len(in_rows):
            links[np.ix_(in_rows, in_columns)] = rows[part][in_rows] @ columns[in_columns].T >= threshold
        yield at, links


def near_vectors(vectors: DataFrame, threshold: float = 0.9, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """One row per vector (vec_id, embedding): vec_id, n_links, component_id, kept."""
    scratch = Scratch(vectors.sparkSession, "vector_join")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    keyed = vectors.select(
        "vec_id",
        F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("key_1"),
        F.when(usable, F.xxhash64(F.lit(2), "embedding")).alias("key_2"),
        "embedding",
    )
    classes = scratch.save(
        keyed.where("key_1 is not null")
        .groupBy("key_1", "key_2")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    n_blocks = -(-classes.count() // block_vectors) or 1
    own = F.pmod(F.xxhash64("class_id"), F.lit(n_blocks)).cast("int")
    tiles = classes.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    tile = ["n_components", "low", "high"]
    placed = tiles.select(
        F.size("embedding").alias("n_components"),
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        "own",
        "class_id",
        "copies",
        "embedding",
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["embedding"].to_numpy()).astype(np.float64)
        # Dividing by the largest component first keeps squares in range.
        values /= np.abs(values).max(axis=1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        rows = np.flatnonzero(group["own"] == low)
        columns = np.flatnonzero(group["own"] == high)
        if not len(rows) or not len(columns):
            return pd.DataFrame({"a": [], "b": [], "n_links": []}, dtype=np.int64)
        ids, copies = group["class_id"].to_numpy(), group["copies"].to_numpy()
        n_links = np.zeros(len(group), np.int64)
        cluster = np.arange(len(group))
        pairs = []
        for at, links in tile_links(values[rows], values[columns], threshold):
            if low == high:
                links[np.arange(len(links)), at + np.arange(len(links))] = False
            else:
                n_links[columns] += copies[rows[at : at + len(links)]] @ links
            n_links[rows[at : at + len(links)]] += links @ copies[columns]
            for row in np.flatnonzero(links.any(axis=1)).tolist():
                own = rows[at + row]
                partners = columns[links[row]]
                # One link to each cluster that this vector does not belong to yet.
                for new in partners[np.unique(cluster[partners], return_index=True)[1]].tolist():
                    if cluster[new] != cluster[own]:
                        pairs.append((ids[own], ids[new], 0))
                        cluster[cluster == cluster[new]] = cluster[own]
        counted = np.flatnonzero(n_links)
        pairs += [(i, i, n) for i, n in zip(ids[counted].tolist(), n_links[counted].tolist(), strict=True)]
        return pd.DataFrame(np.array(pairs, np.int64).reshape(-1, 3), columns=["a", "b", "n_links"])

    found = scratch.save(placed.groupBy(*tile).applyInPandas(compare, "a long, b long, n_links long"))
    components = connected_components(found.where("a <> b").select("a", "b"), scratch).withColumnRenamed("id", "class_id")
    counts = found.where("a = b").groupBy(F.col("a").alias("class_id")).agg(F.sum("n_links").alias("n_links"))
    by_class = (
        classes.drop("embedding")
        .join(counts, "class_id", "left")
        .join(components, "class_id", "left")
        .select(
            "key_1",
            "key_2",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("class_links"),
            F.coalesce("component_id", "class_id").alias("class_component"),
        )
    )
    return (
        keyed.drop("embedding")
        .join(by_class, ["key_1", "key_2"], "left")
        .select(
            "vec_id",
            F.coalesce("class_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("class_component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
