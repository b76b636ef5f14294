"""Deterministic, size-bounded sampling for model fitting."""

import math

from pyspark.sql import Column, DataFrame

from matinee.llm.expressions import uniform_hash


def bounded_sample(
    df: DataFrame, max_rows: int, salt: str, *key_cols: Column | str
) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest hashes of ``key_cols``.

    Only the hashes are sorted to find the threshold; the rows are not shuffled. Rows with the same
    key are included or excluded together, so ties at the threshold can only shrink the sample.
    """
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    key_hash = uniform_hash(salt, *key_cols)
    oversample_fraction = (max_rows + 6 * math.sqrt(max_rows) + 6) / n_rows
    hashes = (
        df.select(key_hash.alias("draw"))
        .filter(f"draw < {oversample_fraction}D")
        .orderBy("draw")
    )
    n_sampled, max_hash = (
        hashes.limit(max_rows + 1).selectExpr("count(*)", "max(draw)").first()
    )
    return df.filter(
        key_hash < (max_hash if n_sampled > max_rows else oversample_fraction)
    )
